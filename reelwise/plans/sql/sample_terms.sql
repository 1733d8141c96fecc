SELECT line_no, label, unnest(features || [':intercept']) AS feature FROM sparse_samples
