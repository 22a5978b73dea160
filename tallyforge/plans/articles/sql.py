"""DuckDB reference queries for the article tests, run against views named after the tables.

DuckDB has no XML parser. ``EXPORTED_PAGES_CTE`` parses exports with regular expressions, which
only works for simple layouts; XML edge cases are tested against a real parser instead.
"""

_STOP_WORDS = (
    "january|february|march|april|may|june|july|august|september|october|november|december"
    "|summer|autumn|winter|spring"
)
_XML_ENTITIES = {
    "&lt;": "'<'",
    "&gt;": "'>'",
    "&quot;": "'\"'",
    "&#13;": "chr(13)",
    "&amp;": "'&'",
}


def _extract_element_sql(tag: str, xml_expr: str) -> str:
    content = (
        f"regexp_extract({xml_expr}, '(?s)<{tag}(?: [^>]*[^/])?>(.*?)</{tag}>', 1)"
    )
    decoded = content
    for entity, character in _XML_ENTITIES.items():
        decoded = f"replace({decoded}, '{entity}', {character})"
    value = f"if({content} LIKE '<![CDATA[%', {content}[10:-4], {decoded})"
    return f"nullif(trim({value}, ' ' || chr(9) || chr(10) || chr(13)), '')"


EXPORTED_PAGES_CTE = rf"""
exports AS (
    SELECT *, CASE WHEN NOT regexp_matches(coalesce(xml_text, ''), '\S') THEN 'missing'
                   WHEN regexp_matches(xml_text, '</export>\s*$') THEN 'ok'
                   ELSE 'ill_formed' END AS status
    FROM article_exports
),
page_elements AS (
    SELECT export_id, unnest(regexp_extract_all(xml_text, '(?s)<page>(.*?)</page>', 1)) AS page
    FROM exports WHERE status = 'ok'
),
exported AS (
    SELECT export_id,
           try_cast({_extract_element_sql("id", "split_part(page, '<revision>', 1)")} AS BIGINT) AS page_id,
           {_extract_element_sql("title", "page")} AS title,
           try_strptime({_extract_element_sql("timestamp", "page")}, '%Y-%m-%dT%H:%M:%SZ') AS revised_at,
           {_extract_element_sql("text", "page")} AS text
    FROM page_elements
)"""


def build_words_cte(source: str) -> str:
    """Build the ``pieces`` and ``words`` CTEs that tokenize the ``text`` column of ``source``."""
    # A dotted capital I lower-cases to two characters, which DuckDB's simple mapping does not do.
    lowercase_text = "lower(replace(text, chr(304), 'i' || chr(775)))"
    return rf"""
cut AS (
    SELECT * EXCLUDE (text), string_split_regex(
        regexp_replace({lowercase_text}, '[.,;:!?()\[\]{{}}]', '', 'g'), '[ \n]+') AS parts
    FROM {source}
),
pieces AS (
    SELECT *, regexp_full_match(word, '[a-z]{{5,}}') AS is_letters,
           regexp_matches(word, '{_STOP_WORDS}') AS holds_stop_word
    FROM (SELECT * EXCLUDE (parts), unnest(parts) AS word, generate_subscripts(parts, 1) AS piece_no
          FROM cut)
),
words AS (SELECT * FROM pieces WHERE is_letters AND NOT holds_stop_word)"""


_STORED_PAGES_CTE = """
all_rows AS (
    SELECT page_id, title, make_timestamp(epoch_us(revision.timestamp)) AS revised_at,
           revision.text AS text
    FROM article_pages
),
once AS (SELECT DISTINCT * FROM all_rows)"""

TOP_WORDS = f"""
WITH {EXPORTED_PAGES_CTE}, {build_words_cte("exported")}
SELECT word, count(*) AS total_count FROM words GROUP BY word
ORDER BY total_count DESC, word LIMIT 10
"""

LOADED_ARTICLES = f"""
WITH {EXPORTED_PAGES_CTE} SELECT page_id AS id, title, revised_at::DATE AS date, text FROM exported
"""

MERGED_REVISIONS = f"""
WITH {EXPORTED_PAGES_CTE}, {_STORED_PAGES_CTE},
versions AS (
    SELECT *, true AS is_stored FROM once
    UNION ALL
    SELECT page_id, title, revised_at, text, false FROM exported WHERE page_id IS NOT NULL
)
SELECT page_id, title, revised_at, text,
       CASE WHEN is_stored THEN 'kept'
            WHEN page_id IN (SELECT page_id FROM once) THEN 'updated' ELSE 'inserted' END AS change
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY page_id
    ORDER BY revised_at DESC NULLS LAST, is_stored DESC, text DESC NULLS LAST, title DESC NULLS LAST
) = 1
"""

EXPORT_AUDIT = f"""
WITH {EXPORTED_PAGES_CTE}
SELECT exports.export_id, status, count(exported.export_id) AS pages,
       count(exported.export_id) - count(page_id) AS no_id,
       count(exported.export_id) - count(revised_at) AS no_timestamp,
       count(exported.export_id) - count(text) AS no_text
FROM exports LEFT JOIN exported ON exported.export_id = exports.export_id
GROUP BY ALL
"""

WORD_FREQUENCIES = f"""
WITH {_STORED_PAGES_CTE}, {build_words_cte("all_rows")}
SELECT word, count(*) AS total_count, count(DISTINCT page_id) AS articles FROM words GROUP BY word
"""

WHOLE_WORD_STOP_FREQUENCIES = f"""
WITH {_STORED_PAGES_CTE}, {build_words_cte("all_rows")}
SELECT word, count(*) AS total_count, holds_stop_word FROM pieces
WHERE is_letters AND NOT regexp_full_match(word, '{_STOP_WORDS}') GROUP BY ALL
"""

MONTHLY_TOP_WORDS = f"""
WITH {_STORED_PAGES_CTE}, {build_words_cte("once")},
totals AS (
    SELECT date_trunc('month', revised_at)::DATE AS month, word, count(*) AS total_count
    FROM words WHERE revised_at IS NOT NULL GROUP BY ALL
)
SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY total_count DESC, word))::INT AS place,
       word, total_count
FROM totals QUALIFY place <= 10
"""

COLLOCATIONS = f"""
WITH {_STORED_PAGES_CTE}, {build_words_cte("once")},
pairs AS (
    SELECT a.word AS first_word, b.word AS second_word, count(*) AS pair_count
    FROM words a JOIN words b ON b.page_id = a.page_id AND b.piece_no = a.piece_no + 1
    GROUP BY ALL
)
SELECT *, pair_count * sum(pair_count) OVER ()
          / (sum(pair_count) OVER (PARTITION BY first_word)
             * sum(pair_count) OVER (PARTITION BY second_word)) AS lift
FROM pairs QUALIFY pair_count >= 5
"""

_PAGE_WORDS_CTE = f"""{_STORED_PAGES_CTE}, {build_words_cte("once")},
page_words AS (SELECT page_id, word, count(*) AS occurrences FROM words GROUP BY ALL)"""

WORD_STATS = f"""
WITH {_PAGE_WORDS_CTE}
SELECT page_id, title, coalesce(sum(occurrences), 0)::BIGINT AS words,
       count(word) AS distinct_words,
       sum(len(word) * occurrences) / sum(occurrences) AS mean_length,
       first(word ORDER BY len(word) DESC, word) AS longest_word,
       first(word ORDER BY occurrences DESC, word) AS top_word
FROM once LEFT JOIN page_words USING (page_id) GROUP BY ALL
"""

KEYWORDS = f"""
WITH {_PAGE_WORDS_CTE},
scored AS (
    SELECT *, occurrences * ln((SELECT count(DISTINCT page_id) FROM page_words)
                               / count(*) OVER (PARTITION BY word)) AS score
    FROM page_words
)
SELECT page_id,
       (row_number() OVER (PARTITION BY page_id ORDER BY round(score, 9) DESC, word))::INT AS place,
       word, occurrences, score
FROM scored QUALIFY place <= 5
"""

WORD_POSITIONS = f"""
WITH {_STORED_PAGES_CTE}, {build_words_cte("once")},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY page_id ORDER BY piece_no))::INT AS word_no
    FROM words
)
SELECT word, page_id, count(*) AS occurrences, list_sort(list(word_no)) AS positions
FROM numbered GROUP BY ALL
"""

BROKEN_LINKS = rf"""
WITH {_STORED_PAGES_CTE},
written AS (
    SELECT page_id, unnest(regexp_extract_all(text, '\[\[([^\[\]]*)\]\]', 1)) AS link FROM once
),
targets AS (
    SELECT trim(string_split_regex(link, '[|#]')[1], ' ') AS target,
           count(DISTINCT page_id) AS pages
    FROM written GROUP BY ALL
)
SELECT target, pages, min(title) AS likely_title
FROM targets LEFT JOIN once ON lower(title) = lower(target)
WHERE target <> '' GROUP BY ALL HAVING count(*) FILTER (title = target) = 0
"""

PENDING_EDITS = f"""
WITH updated AS (SELECT page_id, title, text FROM ({MERGED_REVISIONS}) WHERE change = 'updated'),
texts AS (
    SELECT page_id, text, true AS is_new FROM updated
    UNION
    SELECT page_id, revision.text, false FROM article_pages SEMI JOIN updated USING (page_id)
), {build_words_cte("texts")},
counts AS (
    SELECT page_id, word, count(*) FILTER (NOT is_new) AS was, count(*) FILTER (is_new) AS now
    FROM words GROUP BY ALL
)
SELECT page_id, title, coalesce(sum(was), 0)::BIGINT AS words_before,
       coalesce(sum(now), 0)::BIGINT AS words_after,
       sum(if(now > was, now - was, 0))::BIGINT AS words_added,
       sum(if(was > now, was - now, 0))::BIGINT AS words_removed
FROM updated LEFT JOIN counts USING (page_id) GROUP BY page_id, title
"""

EDITOR_TOTALS = f"""
WITH {EXPORTED_PAGES_CTE},
parts AS (
    SELECT split_part(page, '<revision>', 1) AS head, split_part(page, '<revision>', 2) AS revision,
           regexp_extract(revision, '(?s)<contributor>.*?</contributor>') AS editor
    FROM page_elements
),
edits AS (
    SELECT try_cast({_extract_element_sql("id", "editor")} AS BIGINT) AS editor_id,
           {_extract_element_sql("username", "editor")} AS username,
           try_cast({_extract_element_sql("id", "split_part(revision, '<contributor', 1)")} AS BIGINT) AS edit,
           try_cast({_extract_element_sql("id", "head")} AS BIGINT) AS page_id,
           try_strptime({_extract_element_sql("timestamp", "revision")}, '%Y-%m-%dT%H:%M:%SZ') AS edited_at,
           contains(split_part(revision, '<text', 1), '<minor') AS is_minor
    FROM parts
)
SELECT editor_id, username, count(DISTINCT edit) AS edits,
       count(DISTINCT edit) FILTER (is_minor) AS minor_edits, count(DISTINCT page_id) AS pages,
       min(edited_at) AS first_edit, max(edited_at) AS last_edit
FROM edits WHERE edit IS NOT NULL GROUP BY ALL
"""
