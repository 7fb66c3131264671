WITH bodies AS (
    SELECT DISTINCT request_id, received_at, service, body, CASE WHEN json_valid(body) THEN body END AS document
    FROM score_requests
),
parsed AS (
    SELECT *, json_type(document, '$.features[*]') AS types,
           json_extract_string(document, '$.schema_version') AS version,
           try_cast(json_extract_string(document, '$.features[*]') AS DOUBLE[]) AS features
    FROM bodies
),
judged AS (
    SELECT request_id, received_at, service, features,
           CASE
               WHEN strlen(body) > 8192 THEN 'too_large'
               WHEN NOT coalesce(
                   json_type(document, '$.schema_version') = 'VARCHAR' AND len(types) > 0
                       AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], types),
                   false
               ) THEN 'malformed'
               WHEN len(list_filter(features, lambda x: NOT isfinite(x))) > 0 THEN 'not_finite'
               WHEN version <> CASE service WHEN 'linear' THEN '1.0' ELSE 'logreg_v1' END THEN 'wrong_version'
               WHEN len(features) <> CASE service WHEN 'linear' THEN 5 ELSE 4 END THEN 'wrong_length'
               WHEN len(list_filter(features, lambda x: abs(x) >= 1e6)) > 0 THEN 'magnitude'
           END AS error
    FROM parsed
)
SELECT request_id, error IS NULL AS accepted,
       CASE WHEN accepted THEN
           149.07 - 0.80655042 * (features[1] - 10) / 2 - 12.10480359 * (features[2] - 20) / 4
               + 26.09540471 * (features[3] - 30) / 5 + 13.0463588 * (features[4] - 40) / 8
               - 18.4264794 * (features[5] - 50) / 10
       END AS prediction,
       CASE WHEN accepted THEN '1.0' END AS model_version
FROM judged
WHERE service = 'linear'
