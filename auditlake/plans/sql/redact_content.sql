SELECT vendor, event_id,
    regexp_replace(without_ssns, '(AKIA|ghp_)[A-Za-z0-9]*', '[SECRET]', 'g') AS redacted_text,
    len(regexp_extract_all(content_text, '\b\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}\b')) AS card_hits,
    len(regexp_extract_all(without_cards, '\b\d{3}-\d{2}-\d{4}\b')) AS ssn_hits,
    len(regexp_extract_all(without_ssns, '(AKIA|ghp_)[A-Za-z0-9]*')) AS secret_hits
FROM (
    SELECT *,
        regexp_replace(content_text, '\b\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}\b', '[CARD]', 'g')
            AS without_cards,
        regexp_replace(without_cards, '\b\d{3}-\d{2}-\d{4}\b', '[SSN]', 'g') AS without_ssns
    FROM {{message_events}}
    WHERE content_text IS NOT NULL)
