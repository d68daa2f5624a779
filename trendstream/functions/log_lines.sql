-- Every log record with its decoded line, its fields and the keys that the jobs count by.
WITH decoded AS (
    -- A value that is not valid UTF-8 is cut, in hexadecimal, into whole or broken characters.
    SELECT *, coalesce(try(decode(msg_value)), array_to_string(list_transform(
        regexp_extract_all(
            hex(msg_value),
            '(C[2-F]|D.)([89AB].)?'
            || '|E0([AB].([89AB].)?)?|ED([89].([89AB].)?)?|E.([89AB].){0,2}'
            || '|F0([9AB].([89AB].){0,2})?|F4(8.([89AB].){0,2})?|F[1-3]([89AB].){0,3}'
            || '|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS line
    FROM log_records
),
split AS (
    SELECT *, CASE WHEN rtrim(line, chr(9)) = '' THEN []
                   ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS fields
    FROM decoded
)
SELECT *,
       coalesce(len(fields) = 6, false) AS six_fields,
       fields[3] AS topic,
       CASE WHEN contains(fields[1], ':') THEN split_part(fields[1], ':', 1) END AS raw_hour,
       CASE WHEN six_fields THEN right(regexp_replace(raw_hour, '^[\x00-\x20]+', ''), 2)
            WHEN line IS NOT NULL THEN 'default' END AS hour,
       six_fields::BIGINT AS weight
FROM split
