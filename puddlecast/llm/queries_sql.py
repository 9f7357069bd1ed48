"""Brute-force DuckDB equivalents of the queries in :mod:`puddlecast.llm.queries` that plain SQL can express."""


def _words(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


def _count_matches_sql(pattern: str) -> str:
    return f"len(regexp_extract_all(coalesce(text, ''), '{pattern}'))"


_LOWER_WORDS = _words(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_CLASSES = """
reach(id, other) AS (SELECT id, other FROM links UNION SELECT links.id, reach.other FROM links JOIN reach
    ON links.other = reach.id),
lowest AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id),
classes AS (SELECT id, component_id, count(*) AS n_links FROM links JOIN lowest USING (id) GROUP BY ALL)
"""

NEAR_DUPLICATE_CLASSES = f"""WITH RECURSIVE
split AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
    ]) AS shingles FROM split),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other FROM held a JOIN held b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY id, other, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
{_CLASSES}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM sets LEFT JOIN classes ON id = doc_id
"""

EMBEDDING_DUPLICATES = f"""WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
{_CLASSES}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(component_id, vec_id) AS component_id,
    coalesce(classes.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN classes ON id = vec_id
"""

_LETTERS = _count_matches_sql(r"\pL")
_CAPITALS = _count_matches_sql(r"\p{Lu}")

RULE_VERDICTS = f"""WITH
split AS (
    SELECT doc_id, {_words("text")} AS words, {_count_matches_sql("[#*$%&|<>]")} AS n_symbols, {_LETTERS} AS n_letters,
        {_CAPITALS} AS n_capitals,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF len({_words("line")}) > 0] AS lines
    FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
twice AS (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS covered FROM twice, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (base_failed OR 2 * n_dup_lines > len(lines) OR 4 * n_symbols > n_words OR 2 * n_letters < word_chars
        OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words OR 5 * n_capitals > 3 * n_letters) AS kept
FROM split LEFT JOIN repeats USING (doc_id)
"""


def _count_in_other_docs_sql(*key_exprs: str) -> str:
    partition_key = ", ".join(key_exprs)
    return f"count(*) OVER (PARTITION BY {partition_key}) - count(*) OVER (PARTITION BY {partition_key}, doc_id)"


DOCUMENT_PERPLEXITIES = f"""WITH
marked AS (SELECT doc_id, [' begin'] || {_LOWER_WORDS} || [' end'] AS words FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM marked),
grams AS (
    SELECT *, lag(word) OVER in_text AS second, lag(word, 2) OVER in_text AS third
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
counted AS (
    SELECT doc_id, place, {_count_in_other_docs_sql("place > 1")} AS c0, {_count_in_other_docs_sql("word")} AS c1,
        {_count_in_other_docs_sql("second", "word")} AS c2, if(place > 2, {_count_in_other_docs_sql("third", "second", "word")}, NULL) AS c3
    FROM grams),
scored AS (
    SELECT doc_id, place, CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
        ELSE if(c3 = 0, 0.4, 1) * if(c2 > 0, c2 / lag(c1) OVER in_text, 0.4 * (c1 + 1) / (c0 + 2)) END AS score
    FROM counted WINDOW in_text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(*) - 1 AS n_words, sum(log10(score)) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM scored WHERE place > 1 GROUP BY doc_id
"""
