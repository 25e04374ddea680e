-- Console key:value lines split into key and value; lines without a value dropped.
WITH r AS (SELECT DISTINCT part, record_offset, record_value FROM topic_log WHERE topic = 'console-input'),
s AS (SELECT part, record_offset, string_split(rtrim(record_value, ':'), ':') AS pieces FROM r WHERE record_value IS NOT NULL)
SELECT part, record_offset, pieces[1] AS key, pieces[2] AS value FROM s WHERE len(pieces) >= 2
