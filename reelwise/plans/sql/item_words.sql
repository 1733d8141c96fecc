-- The longest reading at every position, then a walk from each word's end to the next.
WITH RECURSIVE entries AS (SELECT DISTINCT lower(trim(entry, ' ')) AS entry, kind FROM lexicon),
-- DuckDB's lower() lacks Unicode's rule for a sigma that ends a word.
texts AS (
    SELECT item_id, string_split(lower(regexp_replace(
        concat_ws(' ', description, title, item_name),
        '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'
    )), '') AS chars
    FROM item_info
),
positions AS MATERIALIZED (
    SELECT
        item_id,
        pos,
        ch,
        unicode(ch) BETWEEN 19968 AND 40959 AS is_han,
        regexp_full_match(ch, '[\pL\p{Nd}]') AND NOT is_han AS in_run
    FROM (SELECT item_id, unnest(chars) AS ch, generate_subscripts(chars, 1) AS pos FROM texts)
),
tails AS MATERIALIZED (
    SELECT *, count(*) FILTER (NOT in_run) OVER so_far AS run, string_agg(ch, '') OVER ahead AS tail
    FROM positions
    WINDOW
        so_far AS (PARTITION BY item_id ORDER BY pos),
        ahead AS (
            PARTITION BY item_id ORDER BY pos ROWS BETWEEN CURRENT ROW
            AND (SELECT coalesce(max(length(entry)), 0) FROM entries) FOLLOWING
        )
),
readings AS (
    SELECT item_id, pos, entry AS word
    FROM tails JOIN entries ON ch = entry[1] AND starts_with(tail, entry) AND entry <> ''
    UNION ALL
    SELECT item_id, pos, ch FROM positions WHERE is_han
    UNION ALL
    SELECT item_id, pos, string_agg(ch, '') OVER (
        PARTITION BY item_id, run ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
    FROM tails WHERE in_run
),
longest AS MATERIALIZED (
    SELECT item_id, pos, arg_max(word, length(word)) AS word FROM readings GROUP BY item_id, pos
),
hops AS MATERIALIZED (
    SELECT here.*, there.pos AS next_pos
    FROM longest here ASOF LEFT JOIN longest there
        ON here.item_id = there.item_id AND here.pos + length(here.word) <= there.pos
),
walk AS (
    (SELECT * FROM hops QUALIFY pos = min(pos) OVER (PARTITION BY item_id))
    UNION ALL
    SELECT hops.* FROM walk JOIN hops ON hops.item_id = walk.item_id AND hops.pos = walk.next_pos
),
kept AS (
    SELECT item_id, list(word ORDER BY pos) AS words
    FROM walk
    WHERE word NOT IN (SELECT entry FROM entries WHERE kind = 'stop')
    GROUP BY item_id
)
SELECT item_id, coalesce(words, []) AS words FROM texts LEFT JOIN kept USING (item_id)
