WITH trimmed AS (
    SELECT *, regexp_replace(reply, '^\s+|\s+$', '', 'g') AS text FROM model_replies
), bare AS (
    SELECT *, if(starts_with(text, '```'), regexp_replace(text, '^`+(json)?\s*|\s*`*$', '', 'g'), text) AS body
    FROM trimmed
), parsed AS (
    -- DuckDB accepts trailing commas and non-finite numbers, so those are looked for outside the strings.
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
                  regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[}\]]|(?i:nan|inf)'
              ) THEN body END AS document
    FROM bare
), typed AS (
    SELECT *, json_type(document, 'sentiment_score') AS score_type, document ->> 'sentiment_score' AS score_text,
           [json_type(document, 'sentiment_label'), json_type(document, 'topic'), json_type(document, 'key_issue')]
               AS text_types
    FROM parsed
)
SELECT call_id, review_id, reply, CAST(row_number() OVER (PARTITION BY review_id ORDER BY call_id) AS INTEGER) AS turn,
       document ->> 'sentiment_label' AS sentiment_label, TRY_CAST(score_text AS DOUBLE) AS sentiment_score,
       document ->> 'topic' AS topic, document ->> 'key_issue' AS key_issue,
       CASE WHEN call_error IS NOT NULL OR reply IS NULL THEN 'call_failed'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN score_type IS NULL OR list_count(text_types) < 3 THEN 'missing_key'
            WHEN NOT list_has_all(['VARCHAR', 'NULL'], text_types) OR score_type IN ('BOOLEAN', 'ARRAY', 'OBJECT')
                OR (score_type = 'VARCHAR' AND NOT regexp_full_match(score_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
                THEN 'bad_value' END AS reason
FROM typed
