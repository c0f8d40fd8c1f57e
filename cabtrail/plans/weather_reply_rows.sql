WITH p AS (
  SELECT payload_id,
         json_extract(payload, '$.hourly.time') AS t, json_extract(payload, '$.hourly.temperature_2m') AS te,
         json_extract(payload, '$.hourly.precipitation') AS pr, json_extract(payload, '$.hourly.windspeed_10m') AS ws
  FROM weather_payloads WHERE payload IS NOT NULL AND json_valid(payload)
), ok AS (
  SELECT * FROM p
  WHERE json_type(t) = 'ARRAY' AND json_type(te) = 'ARRAY' AND json_type(pr) = 'ARRAY' AND json_type(ws) = 'ARRAY'
    AND json_array_length(t) = json_array_length(te) AND json_array_length(t) = json_array_length(pr)
    AND json_array_length(t) = json_array_length(ws)
), idx AS (
  SELECT *, unnest(range(CAST(json_array_length(t) AS BIGINT))) AS i FROM ok
)
SELECT payload_id,
       try_strptime(json_extract_string(t, '$[' || i || ']'), '%Y-%m-%dT%H:%M') AS time,
       TRY_CAST(json_extract_string(te, '$[' || i || ']') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(pr, '$[' || i || ']') AS DOUBLE) AS precipitation,
       TRY_CAST(json_extract_string(ws, '$[' || i || ']') AS DOUBLE) AS windspeed
FROM idx
