WITH drafts AS {{drafts}},
defined AS (SELECT draft_id, definition ->> 'id' AS subject FROM {{draft_filters}}),
used AS (SELECT draft_id, filter_id AS subject FROM {{draft_members}}),
datasets AS (SELECT draft_id, unnest(json_extract(datasets, '$[*]')) AS dataset FROM drafts),
findings AS (
    SELECT draft_id, subject, 'duplicate_filter' AS rule FROM defined
    GROUP BY draft_id, subject HAVING count(*) > 1
    UNION SELECT *, 'unknown_filter' FROM (FROM used EXCEPT FROM defined)
    UNION SELECT *, 'unused_filter' FROM (FROM defined EXCEPT FROM used)
    UNION SELECT draft_id, entry ->> 'group_id', 'duplicate_group' FROM {{draft_entries}}
    GROUP BY 1, 2, view_rank HAVING count(*) > 1
    UNION SELECT *, 'unknown_source' FROM (
        SELECT draft_id, body ->> 'source' FROM {{draft_views}}
        EXCEPT SELECT draft_id, dataset ->> 'name' FROM datasets)
    UNION SELECT draft_id, dataset ->> 'path', 'missing_path' FROM datasets
    WHERE (dataset ->> 'path') NOT IN ('phenotypes.parquet', 'genotypes.parquet', 'genes.parquet')
)
SELECT draft_id, rule, subject FROM findings JOIN drafts USING (draft_id)
WHERE subject IS NOT NULL AND config IS NOT NULL AND drafts.datasets IS NOT NULL
UNION ALL SELECT draft_id, 'unreadable', 'config_text' FROM drafts WHERE config IS NULL
UNION ALL SELECT draft_id, 'unreadable', 'data_text' FROM drafts WHERE datasets IS NULL
