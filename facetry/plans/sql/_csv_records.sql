-- Splitting at the quotes leaves the text outside them in the odd pieces. There, separators are
-- replaced by control characters, and an empty piece between two quoted ones is a doubled quote.
WITH marked AS (
    SELECT file_id, array_to_string(list_transform(string_split(content, '"'), lambda piece, i:
        if(i % 2 = 0, chr(29) || piece || chr(29),
           replace(regexp_replace(piece, '\r?\n', chr(30), 'g'), ',', chr(31)))), '') AS text
    FROM csv_files
), records AS (
    SELECT file_id, [
        [nullif(replace(regexp_replace(field, '^\x1d|\x1d$', '', 'g'), repeat(chr(29), 2), '"'), '')
         FOR field IN string_split(line, chr(31))]
        FOR line IN string_split(text, chr(30)) IF line <> ''] AS lines
    FROM marked
)
SELECT file_id, lines[2:] AS records, lines[1] IS NOT DISTINCT FROM
           ['id', 'class', 'start', 'stop', 'measurement', 'unit', 'note'] AS header_ok
FROM records
