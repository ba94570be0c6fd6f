-- Every entry with its first line and that line's template.
-- uses: timed
SELECT *, split_part(message, chr(10), 1) AS headline,
    regexp_replace(headline, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '<*>', 'g') AS template
FROM timed
