-- Each detail response with is_valid: one well-formed JSON object.  json_valid also
-- accepts trailing commas, NaN and Infinity, so those are ruled out outside strings.
SELECT account_id, activity_id, status, fetched_at,
       COALESCE(json_valid(body)
                AND json_type(try_cast(body AS JSON)) = 'OBJECT'
                AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'),
                                       '(,[ \t\n\r]*[\]}])|NaN|Infinity'), false) AS is_valid
FROM activity_details
