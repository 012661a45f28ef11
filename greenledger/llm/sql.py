"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL.

The queries read views named after the tables and are not designed to scale.
"""

import re

from greenledger.llm.license_notices import NOTICES

_WORDS = r"SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"

BASE_QUALITY_COUNTS = rf"""
WITH texts AS ({_WORDS}),
windows AS (
    SELECT doc_id, start FROM texts, unnest(range(1, len(words) - 1)) AS starts(start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start], words[start + 1], words[start + 2]) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeated FROM windows, range(3) AS steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM texts)
LEFT JOIN repeats USING (doc_id)
"""

_NOTICE_ROWS = ", ".join(
    f"('{name}', ' {' '.join(re.findall('[a-z0-9]+', wording.lower()))} ')"
    for name, wordings in NOTICES.items()
    for wording in wordings
)

# Only valid when license notices are quoted verbatim.
VERBATIM_LICENSES = rf"""
SELECT doc_id, list_sort(list_distinct(list(license))) AS licenses
FROM (SELECT doc_id, regexp_replace(' ' || lower(text) || ' ', '[^\pL\pN]+', ' ', 'g') AS spelled FROM documents)
LEFT JOIN (VALUES {_NOTICE_ROWS}) notices(license, wording) ON contains(spelled, wording)
GROUP BY 1
"""

DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS ({_WORDS}),
bags AS (
    SELECT doc_id, concat_ws(' ', {", ".join(f"words[start + {step}]" for step in range(1, 6))}) AS shingle,
           count(*) AS weight, sum(weight) OVER (PARTITION BY doc_id) AS size
    FROM texts, unnest(range(greatest(len(words) - 4, 1))) AS starts(start) GROUP BY 1, 2
),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM bags a JOIN bags b USING (shingle) GROUP BY 1, 2, a.size, b.size
    HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.size + b.size)
),
reached AS (SELECT doc_id, doc_id AS here FROM texts UNION SELECT doc_id, there FROM reached JOIN links USING (here))
SELECT doc_id, min(here) AS class_id, class_id = doc_id AS kept FROM reached GROUP BY 1
"""

# Water-filling: raise the word allocation per unit of weight until no additional source reaches its cap.
SOURCE_TARGETS = f"""
WITH RECURSIVE texts AS ({_WORDS}),
sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM texts GROUP BY 1
),
levels AS (
    SELECT 0 AS step, 0::DOUBLE AS level
    UNION ALL
    SELECT step + 1, (
        SELECT sum(source_size * if(level * weight > 2 * source_size, -0.5, 1.5))::DOUBLE
               / sum(weight) FILTER (level * weight <= 2 * source_size)
        FROM sources
    )
    FROM levels WHERE step <= (SELECT count(*) FROM sources)
)
SELECT doc_id, len(words) AS size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM texts JOIN sources ON texts.source IS NOT DISTINCT FROM sources.source
"""

# Only valid when the article is a single `article` element without boilerplate or uncommon character references.
ARTICLE_ELEMENT_TEXTS = r"""
SELECT page_id, url, text, length(text) AS n_chars FROM (
    SELECT page_id, url, coalesce(html, '').regexp_extract('(?s)<article>(.*)</article>', 1)
        .regexp_replace('</?b>', '', 'g').regexp_replace('(<[^>]*>|\s)+', ' ', 'g')
        .regexp_replace('&quot;?', '"', 'g').regexp_replace('&amp;?', '&', 'g').ltrim().rtrim() AS text
    FROM pages
)
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS split(piece)
),
phrases AS (
    SELECT lang, size, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
    FROM pieces, range(1, 5) AS sizes(size)
),
counts AS (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM phrases AS named(lang, size, phrase) GROUP BY 1, 2, 3 HAVING f >= 30
),
scored AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS cut FROM counts) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
),
inner_phrases AS (
    SELECT lang, array_to_string(words[first : last], ' ') AS phrase, max(f) AS longer
    FROM counts, range(1, 4) AS firsts(first), range(2, 5) AS lasts(last)
    WHERE first < last AND last <= size AND last - first + 1 < size GROUP BY 1, 2
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored LEFT JOIN inner_phrases USING (lang, phrase)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY 1) USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= 2000
"""

INFILLING_MANIFEST = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || sha256(concat('7:', doc_id))[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[1 : low], ''), '') AS head,
           coalesce(array_to_string(lines[low + 1 : high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1 : n], ''), '') AS tail,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
