-- Audit line per raw topic record.
SELECT DISTINCT topic, part, record_offset,
       'key = ' || COALESCE(record_key, 'null') || ' value = ' || COALESCE(record_value, 'null')
       || ' with offset = ' || CAST(record_offset AS VARCHAR) || ' partition = ' || CAST(part AS VARCHAR) AS line
FROM topic_log
