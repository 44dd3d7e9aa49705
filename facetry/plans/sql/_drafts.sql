SELECT draft_id,
       CASE WHEN json_valid(config_text) AND regexp_matches(config_text, '^\s*\{')
            THEN config_text END::JSON AS config,
       CASE WHEN json_valid(data_text) AND regexp_matches(data_text, '^\s*\[')
            THEN data_text END::JSON AS datasets
FROM config_drafts
