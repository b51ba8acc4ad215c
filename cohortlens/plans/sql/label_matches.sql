-- Every label paired with each rule of the relation `rules` that it fits.
SELECT grupo_especial, rule_id, politica
FROM (SELECT DISTINCT grupo_especial FROM accounts)
JOIN rules ON CASE match_kind
    WHEN 'equals' THEN grupo_especial = match_text
    WHEN 'like' THEN grupo_especial LIKE match_text
    WHEN 'upper_like' THEN upper(grupo_especial) LIKE match_text
    WHEN 'word' THEN contains(grupo_especial, match_text)
        AND regexp_matches(grupo_especial, '(^|\W)' || regexp_escape(match_text) || '(\W|$)')
    ELSE false
END
