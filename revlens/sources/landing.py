"""The landing folder: lines of CSV files, routed by file name to five typed tables.

A line is split as CSV with one regular expression (commas separate fields except inside
double quotes; a doubled quote inside quotes is one quote), so the field count is exact:
Spark's CSV reader pads short rows and turns unquoted empty fields into nulls, which would
hide a missing trailing field. Each routed line ends in one of three states:

* ``skip``: blank, or equal to its file's header (wherever it occurs);
* ``accept``: the header's field count and every non-empty typed field parses;
* ``reject``: anything else; the line goes to quarantine and the job carries on.

Parsing is row-local (no shuffle); a whole scan of the lines feeds all five routes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.schemas import COMPLIMENTS

# One CSV field after its leading separator: quoted segments (to the closing quote, or to the
# end of the line when unclosed) and plain characters. The quantifiers never give back what they
# took, so a field of any length needs no deep recursion.
FIELD = r',((?:[^,"]++|"(?:[^"]++|"")*+(?:"|\z))*+)'
_QUOTED = r'"((?:[^"]++|"")*+)(?:"|\z)'

# Patterns a non-empty typed field must match before its cast. ``\z`` is the very end of the value,
# where ``$`` would also match before a final line break.
TYPE_PATTERNS = {
    "int": r"^-?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z",
    "time": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z",
}
SPARK_TYPES = {"string": "string", "int": "int", "double": "double", "time": "timestamp_ntz"}


@dataclass(frozen=True)
class Route:
    """A target table fed by the lines of one file name."""

    target: str
    file_name: str
    header: str
    fields: tuple[tuple[str, str], ...]  # (output column or None to drop, type)

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields if name]


_USER_FIELDS = (("user_id", "string"), ("name", "string"), ("review_count", "int"),
                ("joined_at", "time"), ("useful", "int"), ("funny", "int"), ("cool", "int"),
                ("fans", "int"), ("average_stars", "double"),
                *[(c, "int") for c in COMPLIMENTS])

# The five routes of the landing folder: file name, header line and typed fields.
ROUTES = (
    Route("business", "restaurants.csv",
          "business_id,name,address,city,state,postal_code,latitude,longitude,stars,"
          "review_count,is_open",
          (("business_id", "string"), ("name", "string"), ("address", "string"),
           ("city", "string"), ("state", "string"), ("postal_code", "string"),
           ("latitude", "double"), ("longitude", "double"), ("stars", "double"),
           ("review_count", "int"), ("is_open", "int"))),
    Route("reviews", "reviews_notext.csv",
          "review_id,user_id,business_id,stars,useful,funny,cool,date",
          (("review_id", "string"), ("user_id", "string"), ("business_id", "string"),
           ("stars", "double"), ("useful", "int"), ("funny", "int"), ("cool", "int"),
           ("review_ts", "time"))),
    Route("users", "users.csv",
          "user_id,name,review_count,member_since,useful,funny,cool,fans,average_stars,"
          + ",".join(COMPLIMENTS),
          _USER_FIELDS),
    Route("categories", "restaurant_categories.csv", "business_id,categories",
          (("business_id", "string"), ("categories", "string"))),
    Route("annotations", "annotated_reviews.csv", ",0,1,2",
          ((None, "string"), ("business_id", "string"), ("annotation", "string"),
           ("sentiment", "string"))),
)
ROUTES_BY_TARGET = {r.target: r for r in ROUTES}


def split_csv_line(line: Column) -> Column:
    """The decoded fields of one CSV line; an empty field is null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)
    return F.transform(raw, lambda f: F.nullif(
        F.replace(F.regexp_replace(f, _QUOTED, "$1"), F.lit('""'), F.lit('"')), F.lit("")))


def typed_value(value: Column, kind: str) -> Column:
    return value.try_cast(SPARK_TYPES[kind]) if kind != "string" else value


def field_ok(value: Column, kind: str) -> Column:
    """Whether a value is missing or reads as ``kind``."""
    if kind == "string":
        return F.lit(True)
    return value.isNull() | (value.rlike(TYPE_PATTERNS[kind]) & typed_value(value, kind).isNotNull())


def _route_case(routes, fn) -> Column:
    expr = None
    for r in routes:
        cond = F.col("file_name") == r.file_name
        expr = F.when(cond, fn(r)) if expr is None else expr.when(cond, fn(r))
    return expr


def parse_lines(lines: DataFrame, routes=ROUTES,
                keep: Sequence[str] = ("file_path", "file_name", "offset", "body")) -> DataFrame:
    """Route and split landing lines; adds target, status and the decoded field values.

    The split and the status are each computed inside a one-row generator: filters on the
    status (quarantine, accepted rows) cannot be pushed below a generator, so the regular
    expressions run once per line instead of once per reference.
    """
    routed = lines.where(F.col("file_name").isin([r.file_name for r in routes]))
    line = F.regexp_replace("body", r"\r\z", "")
    split = routed.select(*keep, F.inline(F.array(F.struct(
        line.alias("_line"), split_csv_line(line).alias("values")))))

    def accepted(r: Route) -> Column:
        ok = F.size("values") == len(r.fields)
        for i, (_, kind) in enumerate(r.fields):
            ok = ok & field_ok(F.get(F.col("values"), i), kind)
        return ok

    blank = F.col("_line").rlike(r"^\s*\z")
    is_header = F.col("_line") == _route_case(routes, lambda r: F.lit(r.header))
    status = (F.when(blank | is_header, F.lit("skip"))
              .when(_route_case(routes, accepted), F.lit("accept"))
              .otherwise(F.lit("reject")))
    target = _route_case(routes, lambda r: F.lit(r.target))
    return split.select(*keep, "values", F.inline(F.array(F.struct(
        target.alias("target"), status.alias("status"))))).select(
        *keep, "target", "status", "values")


def route_rows(parsed: DataFrame, target: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed accepted rows of one route (no trimming, no deduplication), after ``keep`` columns."""
    r = ROUTES_BY_TARGET[target]
    cols = [typed_value(F.get(F.col("values"), i), kind).alias(name)
            for i, (name, kind) in enumerate(r.fields) if name]
    return parsed.where((F.col("target") == target) & (F.col("status") == "accept")
                        ).select(*keep, *cols)


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "reject").select("file_path", "file_name", "offset", "body")


def route_counts(parsed: DataFrame, routes=ROUTES) -> DataFrame:
    """(target, accepted, rejected) for every route, zeros included, from one aggregation."""
    aggs = []
    for r in routes:
        is_r = F.col("target") == r.target
        aggs += [F.count(F.when(is_r & (F.col("status") == "accept"), 1)).alias(f"a_{r.target}"),
                 F.count(F.when(is_r & (F.col("status") == "reject"), 1)).alias(f"r_{r.target}")]
    wide = parsed.agg(*aggs)
    pairs = ", ".join(f"'{r.target}', a_{r.target}, r_{r.target}" for r in routes)
    return wide.selectExpr(f"stack({len(routes)}, {pairs}) AS (target, accepted, rejected)")


# Reference SQL (DuckDB dialect) over a ``landing_lines`` view, built from the route table
# above so both sides read the same headers and types; tests compare the plans with it.
_DUCK_TYPES = {"string": "VARCHAR", "int": "INTEGER", "double": "DOUBLE", "time": "TIMESTAMP"}
_DUCK_PATTERNS = {"int": "-?[0-9]+", "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)",
                  "time": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"}


def _duck_ok(i: int, kind: str) -> str:
    if kind == "string":
        return "TRUE"
    v = f"v[{i + 1}]"
    return (f"({v} IS NULL OR (regexp_full_match({v}, '{_DUCK_PATTERNS[kind]}') "
            f"AND TRY_CAST({v} AS {_DUCK_TYPES[kind]}) IS NOT NULL))")


def parsed_sql(routes=ROUTES) -> str:
    """WITH clause of ``parsed``: routed lines with their fields ``v``, target and status."""
    names = ", ".join(f"'{r.file_name}'" for r in routes)
    header = " ".join(f"WHEN '{r.file_name}' THEN '{r.header}'" for r in routes)
    target = " ".join(f"WHEN '{r.file_name}' THEN '{r.target}'" for r in routes)
    ok = " ".join(
        f"WHEN '{r.file_name}' THEN len(v) = {len(r.fields)} AND "
        + " AND ".join(_duck_ok(i, k) for i, (_, k) in enumerate(r.fields))
        for r in routes)
    return rf"""
WITH l AS (
  SELECT *, regexp_replace(body, '\r$', '') AS line FROM landing_lines WHERE file_name IN ({names})
),
s AS (
  SELECT *, CASE file_name {target} END AS target,
         list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*(?:"|$)|[^,"])*)', 1),
           lambda f: nullif(replace(regexp_replace(f, '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'),
                                    '""', '"'), '')) AS v
  FROM l
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(line, '\s*') OR line = (CASE file_name {header} END)
                 THEN 'skip'
                 WHEN (CASE file_name {ok} END) THEN 'accept' ELSE 'reject' END AS status
  FROM s
)"""


def _duck_route(target: str) -> str:
    r = ROUTES_BY_TARGET[target]
    cols = ", ".join(
        (f"TRY_CAST(v[{i + 1}] AS {_DUCK_TYPES[k]})" if k != "string" else f"v[{i + 1}]")
        + f" AS {name}" for i, (name, k) in enumerate(r.fields) if name)
    return (parsed_sql() + f"\nSELECT {cols} FROM parsed "
            f"WHERE target = '{target}' AND status = 'accept'")


INGEST_RESTAURANT_LINES_SQL = _duck_route("business")
INGEST_REVIEW_LINES_SQL = _duck_route("reviews")
INGEST_USER_LINES_SQL = _duck_route("users")
INGEST_CATEGORY_LINES_SQL = _duck_route("categories")
INGEST_ANNOTATION_LINES_SQL = _duck_route("annotations")
INGEST_REJECTS_SQL = parsed_sql() + """
SELECT file_path, file_name, "offset", body FROM parsed WHERE status = 'reject'"""
INGEST_FOLDER_SQL = parsed_sql() + """,
t(target) AS (VALUES ('business'), ('reviews'), ('users'), ('categories'), ('annotations'))
SELECT t.target, count(*) FILTER (WHERE p.status = 'accept') AS accepted,
       count(*) FILTER (WHERE p.status = 'reject') AS rejected
FROM t LEFT JOIN parsed p ON p.target = t.target GROUP BY t.target"""
INGESTED_USER_KEY_VIOLATIONS_SQL = "WITH u AS (" + INGEST_USER_LINES_SQL + """)
SELECT user_id, count(*) AS copies FROM u GROUP BY user_id
HAVING count(*) > 1 OR user_id IS NULL"""
LOADED_FILES_SQL = parsed_sql() + """
SELECT file_path, file_name, count(*) FILTER (WHERE status = 'accept') AS loaded
FROM parsed GROUP BY file_path, file_name"""
