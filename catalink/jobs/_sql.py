"""Building blocks of the independent DuckDB SQL that tests compare the jobs against.

The SQL states each result independently of the Spark plan: the search, for example, checks
every (query, post) pair with ``list_has_all`` instead of joining on a rarest token.
"""

from __future__ import annotations

from catalink.functions.time import utc_year_bounds
from catalink.settings import DEFAULT_TITLE_PATTERNS

LO, HI = utc_year_bounds(2011, 2013)


def u16len(e: str) -> str:
    """UTF-16 length: characters outside the Basic Multilingual Plane count 2."""
    return f"length(regexp_replace({e}, '[\\x{{10000}}-\\x{{10FFFF}}]', 'xx', 'g'))"


def clean(e: str) -> str:
    """Erase each title pattern in order, every match."""
    out = e
    for p in DEFAULT_TITLE_PATTERNS:
        out = f"regexp_replace({out}, '{p}', '', 'g')"
    return out


def tokens(e: str) -> str:
    return f"list_distinct(regexp_extract_all(lower({e}), '[a-z0-9]+'))"


def surviving(lo: int = LO, hi: int = HI) -> str:
    return (
        "SELECT * FROM reviews WHERE reviewText IS NOT NULL AND reviewText <> '' "
        f"AND unixReviewTime >= {lo} AND unixReviewTime < {hi}"
    )


DOCS = f"""docs AS (
  SELECT id, text, author_id, {tokens('text')} AS toks
  FROM (SELECT DISTINCT ON (CAST(id AS BIGINT)) CAST(id AS BIGINT) AS id, text,
               coalesce(author_id, '') AS author_id FROM posts)
)"""


def search_ctes(wanted: str, fetch: int = 500) -> str:
    """CTEs ``matches`` (query, id, text, author_id, rnk) and ``fresh`` (query, results) for the
    distinct queries in CTE ``wanted``."""
    return f"""{DOCS},
qtok AS (SELECT query, {tokens('query')} AS toks FROM {wanted}),
matches AS (
  SELECT q.query, d.id, d.text, d.author_id,
         row_number() OVER (PARTITION BY q.query ORDER BY d.id DESC) AS rnk
  FROM qtok q JOIN docs d ON len(q.toks) > 0 AND list_has_all(d.toks, q.toks)
),
lists AS (
  SELECT query, list(struct_pack(id := id, text := text, author_id := author_id) ORDER BY id DESC) AS results
  FROM matches WHERE rnk <= {fetch} GROUP BY query
),
fresh AS (SELECT w.query, coalesce(l.results, []) AS results FROM {wanted} w LEFT JOIN lists l USING (query))"""


def enriched_ctes(lo: int = LO, hi: int = HI) -> str:
    """CTEs ending in ``enriched`` (asin, title, tweets, query, from_cache): the whole job's rows."""
    return f"""WITH
survivors AS (SELECT DISTINCT asin FROM ({surviving(lo, hi)})),
gated AS (SELECT asin, title FROM products WHERE {u16len("coalesce(title, '')")} >= 100),
requests AS (SELECT DISTINCT asin, {clean('title')} AS title FROM gated WHERE asin IN (SELECT asin FROM survivors)),
searchable AS (SELECT asin, title, lower(title) AS query FROM requests WHERE {u16len('lower(title)')} < 500),
wanted AS (SELECT DISTINCT query FROM searchable WHERE query NOT IN (SELECT query FROM search_cache)),
{search_ctes('wanted')},
answers AS (
  SELECT query, results, true AS from_cache FROM search_cache WHERE query IN (SELECT query FROM searchable)
  UNION ALL SELECT query, results, false AS from_cache FROM fresh
),
enriched AS (SELECT s.asin, s.title, a.results AS tweets, s.query, a.from_cache FROM searchable s JOIN answers a USING (query))"""
