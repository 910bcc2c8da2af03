"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

FILTER_INTERACTIONS = r"""WITH
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part,
        concat(
            if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
        EXISTS (FROM labels l WHERE l.doc_id = t.doc_id AND quality = 1) AS good,
        EXISTS (FROM labels l WHERE l.doc_id = t.doc_id AND l.toxic = 1) AS harmful
    FROM texts t),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) s (step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
fates AS (
    SELECT *, filter_order[step] AS own, contains(failed, own) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps),
counted AS (
    SELECT part, filter_order, step, own,
        sum(if(fails OR gone, 0, n))::BIGINT AS kept,
        sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
        sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
        sum(if(failed = own, n, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT gone AND good, n, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT gone AND harmful, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley, own AS "filter"
FROM counted"""

LICENSE_FAMILY_MENTIONS = r"""WITH
phrases (label, phrase) AS (VALUES
    ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
    ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT serial, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
found AS (
    SELECT serial, place, label FROM placed JOIN phrases ON word = phrase[1] JOIN texts USING (serial)
    WHERE words[place + 1 : place + len(phrase)] = phrase)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT serial, doc_id, len(words) AS n_words FROM texts) LEFT JOIN found USING (serial)
GROUP BY serial, doc_id, n_words"""
