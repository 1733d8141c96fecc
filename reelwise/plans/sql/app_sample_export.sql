WITH named AS (
    SELECT device_id, app_id, label, crosses || [
        'All,0',
        'Item.id,' || app_id,
        'Item.screen,' || screen,
        'Item.name,' || ch_name,
        'Item.author,' || author,
        'Item.sversion,' || sversion,
        'Item.network,' || mnc,
        'Item.dgner,' || designer,
        'Item.icount,' || icon_count,
        'Item.stars,' || try_cast(stars::VARCHAR AS DECIMAL(38, 2)),
        'Item.comNum,' || comment_num,
        'Item.font,' || font,
        'Item.price,' || price,
        'Item.fsize,' || file_size,
        'Item.ischarge,' || ischarge,
        'Item.downNum,' || dlnum
    ] AS raw_names
    FROM crossed_views
),
cleaned AS (
    SELECT *, list_sort(list_distinct(
        [regexp_replace(raw_name, '[:;\t\r\n]', '_', 'g') FOR raw_name IN raw_names]
    )) AS features
    FROM named
)
SELECT
    device_id,
    app_id,
    label || chr(9) || array_to_string([feature || ':1' FOR feature IN features], ';')
        AS sample_line
FROM cleaned
