"""DuckDB reference queries for testing the sales jobs, run on views named after the input tables."""

_COLUMNS = (
    "title, console, genre, publisher, developer, "
    "na_sales, jp_sales, pal_sales, other_sales, release_date"
)
_NUMBER_PATTERN = r"NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _parse_number_sql(index: int) -> str:
    return f"CASE WHEN regexp_full_match(f[{index}], '{_NUMBER_PATTERN}') THEN f[{index}]::DOUBLE END"


PARSED_LINES_CTE = rf"""
fields AS (
    SELECT file_id, line_no, raw_line,
           [nullif(trim(field, '"'), '')
            FOR field IN regexp_extract_all(raw_line || '|', '("[^"]*"|[^|]*)\|', 1)] AS f
    FROM game_sales_lines
    WHERE line_no > 1 AND regexp_matches(raw_line, '\S')
),
typed AS (
    SELECT *, f[1] AS title, f[2] AS console, f[3] AS genre, f[4] AS publisher, f[5] AS developer,
           {_parse_number_sql(6)} AS na_sales, {_parse_number_sql(7)} AS jp_sales,
           {_parse_number_sql(8)} AS pal_sales, {_parse_number_sql(9)} AS other_sales,
           CASE WHEN regexp_full_match(f[10], '\d\d\d\d-\d\d-\d\d')
                THEN try_cast(f[10] AS DATE) END AS release_date
    FROM fields
),
parsed_lines AS (
    SELECT *, CASE WHEN len(f) <> 10 THEN 'field_count'
                   WHEN list_count(f[6:9])
                        > list_count([na_sales, jp_sales, pal_sales, other_sales]) THEN 'bad_number'
                   WHEN f[10] IS NOT NULL AND release_date IS NULL THEN 'bad_date' END AS reason
    FROM typed
)"""


def build_exact_sales_cte(source: str) -> str:
    """Build the ``sales`` and ``decade`` CTEs, with sales as decimals and null or NaN as zero."""
    sales_exprs = ", ".join(
        f"if(NOT isnan({region}_sales), {region}_sales, 0)::DECIMAL(28, 10) AS {region}"
        for region in ("na", "jp", "pal", "other")
    )
    return f"""
sales AS (
    SELECT *, year(release_date)::INT AS year, {sales_exprs}, na + jp + pal + other AS world
    FROM {source}
),
decade AS (SELECT * FROM sales WHERE year BETWEEN 2001 AND 2010)"""


_CATALOGUE_CTE = build_exact_sales_cte("game_sales")

_YEARLY_TOTALS_CTE = """
yearly AS (
    SELECT publisher, year, round(sum(jp), 2) AS japan, round(sum(world), 2) AS world,
           round(sum(world) FILTER (console = 'PS2'), 2) AS ps2
    FROM decade GROUP BY ALL
)"""

JAPAN_TOP_PUBLISHER_YEARLY_TOTALS = f"""
WITH {PARSED_LINES_CTE}, {build_exact_sales_cte("parsed_lines")}, {_YEARLY_TOTALS_CTE}
SELECT year, publisher, japan::DOUBLE AS japan_total, world::DOUBLE AS global_total,
       ps2::DOUBLE AS ps2_total
FROM yearly
WHERE publisher = (SELECT publisher FROM decade GROUP BY publisher
                   ORDER BY round(sum(jp), 2) DESC, publisher NULLS LAST LIMIT 1)
ORDER BY year
"""

LOADED_SALES = f"WITH {PARSED_LINES_CTE} SELECT {_COLUMNS} FROM parsed_lines"

REJECTED_LINES = f"""
WITH {PARSED_LINES_CTE}
SELECT file_id, line_no, raw_line, reason FROM parsed_lines WHERE reason IS NOT NULL
"""

MERGED_CATALOGUE = f"""
WITH {PARSED_LINES_CTE},
delivered AS (
    SELECT {_COLUMNS} FROM parsed_lines
    WHERE reason IS NULL AND title IS NOT NULL AND console IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, console ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT {_COLUMNS}, 'kept' AS change FROM game_sales ANTI JOIN delivered USING (title, console)
UNION ALL
SELECT {_COLUMNS}, 'updated' FROM delivered SEMI JOIN game_sales USING (title, console)
UNION ALL
SELECT {_COLUMNS}, 'inserted' FROM delivered ANTI JOIN game_sales USING (title, console)
"""

RELEASE_WINDOW = """
SELECT console, publisher,
       if(NOT isnan(na_sales), na_sales, 0) AS na_sales,
       if(NOT isnan(jp_sales), jp_sales, 0) AS jp_sales,
       if(NOT isnan(pal_sales), pal_sales, 0) AS pal_sales,
       if(NOT isnan(other_sales), other_sales, 0) AS other_sales,
       release_date
FROM game_sales WHERE year(release_date) BETWEEN 2001 AND 2010
"""

TOP_PUBLISHERS_BY_REGION = f"""
WITH {_CATALOGUE_CTE},
by_region AS (
    SELECT publisher, unnest(['na', 'jp', 'pal', 'other', 'global']) AS region,
           unnest([na, jp, pal, other, world]) AS sold
    FROM decade
)
SELECT region, publisher, round(sum(sold), 2)::DOUBLE AS total, count(*) AS releases
FROM by_region GROUP BY region, publisher
QUALIFY row_number() OVER (PARTITION BY region ORDER BY total DESC, publisher NULLS LAST) = 1
"""

PUBLISHER_YEARLY_STATS = f"""
WITH {_CATALOGUE_CTE}, {_YEARLY_TOTALS_CTE}
SELECT y.publisher, y.year, y.japan::DOUBLE AS japan_total, y.world::DOUBLE AS global_total,
       y.ps2::DOUBLE AS ps2_total,
       (rank() OVER (PARTITION BY y.year ORDER BY y.japan DESC))::INT AS japan_rank,
       (y.world - earlier.world)::DOUBLE AS global_change
FROM yearly y LEFT JOIN yearly earlier
  ON earlier.publisher IS NOT DISTINCT FROM y.publisher AND earlier.year = y.year - 1
"""

CONSOLE_SHARES = f"""
WITH {_CATALOGUE_CTE},
by_region AS (
    SELECT year, console, unnest(['na', 'jp', 'pal', 'other']) AS region,
           unnest([na, jp, pal, other]) AS sold
    FROM sales WHERE year IS NOT NULL
),
totals AS (
    SELECT year, region, console, round(sum(sold), 2)::DOUBLE AS total,
           round(sum(sum(sold)) OVER (PARTITION BY year, region), 2)::DOUBLE AS market_total
    FROM by_region GROUP BY year, region, console
)
SELECT *, CASE WHEN market_total > 0 THEN 100 * total / market_total END AS share_pct FROM totals
"""

SUBTOTALS = f"""
WITH {_CATALOGUE_CTE}
SELECT ['genre_console', 'genre', 'console', 'all'][grouping(genre, console) + 1] AS level,
       genre, console, count(*) AS releases,
       round(sum(na), 2)::DOUBLE AS na_total, round(sum(jp), 2)::DOUBLE AS jp_total,
       round(sum(pal), 2)::DOUBLE AS pal_total, round(sum(other), 2)::DOUBLE AS other_total,
       round(sum(world), 2)::DOUBLE AS global_total
FROM sales GROUP BY CUBE (genre, console) HAVING count(*) > 0
"""

TOP_TITLES = f"""
WITH {_CATALOGUE_CTE},
titles AS (
    SELECT genre, title, round(sum(world), 2)::DOUBLE AS global_total,
           count(DISTINCT console) AS consoles, min(release_date) AS first_release
    FROM sales WHERE genre IS NOT NULL AND title IS NOT NULL GROUP BY ALL
)
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY global_total DESC, title))::INT AS place,
       title, global_total, consoles, first_release
FROM titles QUALIFY place <= 10
"""

SPELLING_VARIANTS = f"""
WITH {_CATALOGUE_CTE},
spellings AS (
    SELECT publisher, count(*) AS releases, round(sum(world), 2)::DOUBLE AS global_total
    FROM sales WHERE publisher IS NOT NULL GROUP BY ALL
)
SELECT publisher, first(publisher) OVER same_name AS usual_spelling, releases, global_total
FROM spellings
WINDOW same_name AS (
    PARTITION BY regexp_extract_all(lower(publisher), '[^ ]+') ORDER BY releases DESC, publisher
)
QUALIFY publisher <> usual_spelling
"""

DUPLICATE_GAMES = """
WITH listings AS (
    SELECT title, console, game_sales AS whole_row,
           list_sum([if(figure IS NULL OR isnan(figure), 0, figure)::DECIMAL(30, 8)
                     FOR figure IN [na_sales, jp_sales, pal_sales, other_sales]]) AS sold
    FROM game_sales WHERE title IS NOT NULL AND console IS NOT NULL
)
SELECT title, console, count(*) AS listings, count(DISTINCT whole_row) AS versions,
       round(min(sold), 2)::DOUBLE AS lowest_total, round(max(sold), 2)::DOUBLE AS highest_total,
       round(sum(sold) - max(sold), 2)::DOUBLE AS surplus_total
FROM listings GROUP BY title, console HAVING count(*) > 1
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER game, '{name}', NULL)"
    for name in _COLUMNS.split(", ")
)
_GAME_WINDOW = "WINDOW game AS (PARTITION BY title, console ORDER BY file_id)"

GAME_VERSIONS = f"""
WITH {PARSED_LINES_CTE},
listings AS (
    SELECT * FROM parsed_lines WHERE reason IS NULL AND title IS NOT NULL AND console IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY title, console, file_id)
),
compared AS (
    SELECT *, row_number() OVER game = 1 AS is_first, [{_CHANGED_COLUMN_EXPRS}] AS changes
    FROM listings {_GAME_WINDOW}
)
SELECT {_COLUMNS}, (row_number() OVER game)::INT AS version, file_id AS from_file_id,
       lead(file_id) OVER game AS to_file_id,
       [name FOR name IN changes IF name IS NOT NULL AND NOT is_first] AS changed
FROM compared WHERE is_first OR list_count(changes) > 0 {_GAME_WINDOW}
"""
