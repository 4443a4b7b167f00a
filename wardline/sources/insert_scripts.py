"""Reading and writing tables as SQL dumps of multi-row INSERT statements.

Strings use MySQL quoting. Each statement ends with a semicolon at the end of a line. Spark splits
files on that delimiter, so a large script is read in parallel. Line breaks inside string literals
should therefore be escaped, as `write_scripts` always does. Timestamps are in UTC.

A leading comment such as `-- statement 12` numbers a statement. A long statement may be split into
parts, each preceded by a comment such as `-- statement 12 part 3`.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    timestamp_add,
    transform,
    unix_micros,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType

from wardline.functions.dates import utc_day
from wardline.integrity.columns import (
    AuditStamp,
    default_value,
    parse_text,
    reason,
    collect_reasons,
)
from wardline.operators.timeline import Timeline
from wardline.schema import Field, TableSpec

ROWS_PER_STATEMENT = 500

# Sort columns that define row order across a directory of scripts.
SCRIPT_ORDER = ("file", "block", "record", "statement_number", "row_number")

# Maps each special character to the character used in its backslash escape.
_ESCAPES = {"\0": "0", "\b": "b", "\n": "n", "\r": "r", "\t": "t", "\x1a": "Z"}

# All repetition is possessive, so matching takes linear time and cannot overflow the stack on long statements.
_STRING_LITERAL = r"'(?:[^'\\]++|\\.|'')*+'"
_COMMENT = r"--[^\n]*+|#[^\n]*+|/\*(?:[^*]++|\*(?!/))*+\*/"
_VALUE = rf"(?:{_STRING_LITERAL}|[-+.\w]++(?:\(\))?+)"
_ROW = rf"\(\s*+{_VALUE}(?:\s*+,\s*+{_VALUE})*+\s*+\)"
_HEADER = r"\A\s*+INSERT\s++INTO\s++(?:`?\w++`?\.)?`?(\w++)`?\s*+(?:\(([\w`,\s]++)\))?\s*+VALUES\s*+"
_INSERT = rf"{_HEADER}{_ROW}(?:\s*+,\s*+{_ROW})*+\s*+\z"
_STATEMENT = rf"(?:{_STRING_LITERAL}|[^;']++|'.*+)++"
_IGNORED_STATEMENT = r"\A\s*+(?:\z|(?:USE|SET|LOCK|UNLOCK|START|BEGIN|COMMIT)\b)"
_STATEMENT_NUMBER_COMMENT = (
    r"(?m)^[ \t\x{FEFF}]*+-- statement (-?[0-9]++)(?: part ([0-9]++))?+[ \t]*+$"
)

# SQL keywords and functions that return the current date or timestamp.
_CURRENT_DATE_KEYWORDS = ("CURDATE()", "CURRENT_DATE", "CURRENT_DATE()")
_CURRENT_TIMESTAMP_KEYWORDS = ("NOW()", "CURRENT_TIMESTAMP", "CURRENT_TIMESTAMP()")


def write_scripts(
    rows: DataFrame,
    spec: TableSpec,
    folder: str,
    rows_per_statement: int = ROWS_PER_STATEMENT,
) -> None:
    """Write `rows` to a new `folder` as INSERT statements of about `rows_per_statement` rows each."""
    num_statements = max(1, ceil(rows.count() / rows_per_statement))
    part = pmod(xxhash64(spec.id), lit(num_statements)) + 1
    _write(
        rows,
        spec,
        format_string(f"-- {spec.name}, part %d of {num_statements}", part),
        spec.id,
        folder,
    )


def write_numbered_scripts(
    rows: DataFrame, spec: TableSpec, number_col: str, order_col: str, folder: str
) -> None:
    """Write one numbered statement per value of `number_col`, with its rows sorted by `order_col`.

    Only table columns present in `rows` are written. `rows` is evaluated multiple times.
    """
    ranked = Timeline.of(
        rows.withColumn("place", col(order_col)), number_col, ["place"]
    ).sum_before("before", lit(1))
    part = expr(f"coalesce(before, 0) div {ROWS_PER_STATEMENT} + 1")
    _write(
        ranked.rows,
        spec,
        format_string("-- statement %d part %d", number_col, part),
        order_col,
        folder,
    )


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the statements from all scripts in `folder`, skipping comments and session commands such as USE.

    Each row has the `statement`, its source position, and `statement_no` and `part` if a comment provides them.
    Well-formed INSERTs also have lowercase `table` and `columns`. For other statements `table` is null, but
    `target` still holds the table name if the INSERT header can be parsed.
    """
    records_df = _read_script_records(spark, folder).withColumns(
        {
            "statement_no": regexp_extract(
                "value", _STATEMENT_NUMBER_COMMENT, 1
            ).try_cast("long"),
            "part": regexp_extract("value", _STATEMENT_NUMBER_COMMENT, 2).try_cast(
                "long"
            ),
            "text": regexp_replace(
                "value", rf"(?s)({_STRING_LITERAL})|{_COMMENT}|\A\x{{FEFF}}", "$1"
            ),
        }
    )
    statement = col("statement")
    target, column_list = (
        lower(regexp_extract(statement, f"(?is){_HEADER}", group)) for group in (1, 2)
    )
    return (
        records_df.select(
            "*",
            posexplode(_find_all("text", _STATEMENT)).alias(
                "statement_number", "statement"
            ),
        )
        .where(~statement.rlike(f"(?i){_IGNORED_STATEMENT}"))
        .drop("value", "text")
        .withColumn("target", nullif(target, lit("")))
        .withColumn("table", when(statement.rlike(f"(?is){_INSERT}"), col("target")))
        .withColumn("columns", _find_all(column_list, r"\w+"))
    )


def read_rows(
    statements_df: DataFrame, spec: TableSpec, stamp: AuditStamp
) -> DataFrame:
    """Parse one table's INSERT statements into typed rows with their source positions.

    Values map to the statement's column list, or positionally to all columns if there is no list.
    Omitted columns take their defaults, and an omitted id is null. Rows that fail to parse have
    `reasons` and their raw `text` populated. Table constraints are not validated here.
    """
    declared_cols = lit(spec.columns)
    insert_cols = when(size("columns") > 0, col("columns")).otherwise(declared_cols)
    header_cols = {
        "width": size(insert_cols),
        "known_columns": size(array_intersect(insert_cols, declared_cols)),
        "places": array(
            *(
                array_position(insert_cols, name).cast("int") - 1
                for name in spec.columns
            )
        ),
    }
    body = regexp_replace("statement", f"(?is){_HEADER}", "")
    errors = [
        when(col("known_columns") < col("width"), "unknown or repeated column"),
        when(size("values") != col("width"), "wrong number of values"),
    ]
    typed_cols = {}
    for index, field in enumerate(spec.fields):
        token = get("values", col("places")[index])
        keyword = (
            when(token.isNull(), "DEFAULT")
            .when(~token.startswith("'"), upper(token))
            .otherwise("")
        )
        parsed_value = coalesce(
            _parse_sql_literal(field, token),
            _resolve_datetime_keyword(field, keyword, stamp),
        )
        typed_cols[field.name] = when(
            keyword == "DEFAULT", default_value(field, stamp)
        ).otherwise(parsed_value)
        errors.append(
            when(
                col(field.name).isNull() & ~keyword.isin("NULL", "DEFAULT"),
                reason(field.name, "type"),
            )
        )
    position_cols = ["statement_no", "part", *SCRIPT_ORDER]
    return (
        statements_df.where(col("table") == spec.name)
        .withColumns(header_cols)
        .select(
            *position_cols[:-1],
            *header_cols,
            posexplode(_find_all(body, _ROW)).alias("row_number", "text"),
        )
        .withColumn("values", _find_all("text", _VALUE))
        .withColumns(typed_cols)
        .select(
            *position_cols,
            *spec.columns,
            collect_reasons(errors).alias("reasons"),
            "text",
        )
        .withColumn("text", when(size("reasons") > 0, col("text")))
    )


def _write(
    rows: DataFrame, spec: TableSpec, comment: Column, order_col: str, folder: str
) -> None:
    """Group rows by `comment` and write one INSERT statement per group, preceded by that comment."""
    fields = [field for field in spec.fields if field.name in rows.columns]
    row_sql = concat(
        lit("("), concat_ws(", ", *map(_to_sql_literal, fields)), lit(")")
    ).alias("row")
    header = f"\nINSERT INTO {spec.name} ({', '.join(field.name for field in fields)}) VALUES\n"
    (
        rows.groupBy(comment.alias("comment"))
        .agg(
            array_join(
                sort_array(collect_list(struct(order_col, row_sql)))["row"], ",\n"
            ).alias("rows")
        )
        .select(concat("comment", lit(header), "rows", lit(";")))
        .write.text(folder)
    )


def _read_script_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split each file on end-of-line semicolons. A first pass detects files with CRLF line endings."""
    file_path = col("_metadata.file_path")

    def read_delimited(separator: str) -> DataFrame:
        return spark.read.text(folder, lineSep=separator, recursiveFileLookup=True)

    def add_position(df: DataFrame) -> DataFrame:
        position_cols = (
            file_path,
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        return df.select(*position_cols, "value").toDF(*SCRIPT_ORDER[:3], "value")

    crlf_files_df = (
        read_delimited("\n")
        .where(col("value").endswith(";\r"))
        .select(file_path)
        .distinct()
    )
    is_crlf = file_path.isin([row[0] for row in crlf_files_df.collect()])
    return add_position(read_delimited(";\n").where(~is_crlf)).union(
        add_position(read_delimited(";\r\n").where(is_crlf))
    )


def _resolve_datetime_keyword(
    field: Field, keyword: Column, stamp: AuditStamp
) -> Column:
    """Resolve a current date/time keyword from `stamp`. Return null for other keywords or non-temporal fields."""
    if not isinstance(field.type, DateType | TimestampType):
        return lit(None)
    today = parse_text(field, utc_day(lit(stamp.time)).cast("string"))
    now = lit(stamp.time) if isinstance(field.type, TimestampType) else today
    return when(keyword.isin(*_CURRENT_DATE_KEYWORDS), today).when(
        keyword.isin(*_CURRENT_TIMESTAMP_KEYWORDS), now
    )


def _find_all(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(f"(?s){pattern}"), 0)


def _to_sql_literal(field: Field) -> Column:
    value = col(field.name)
    if isinstance(field.type, TimestampType):
        utc_timestamp = timestamp_add(
            "MICROSECOND", unix_micros(value), expr("timestamp_ntz '1970-01-01'")
        )
        text = utc_timestamp.cast("string")
    elif isinstance(field.type, StringType):
        text = regexp_replace(value, r"[\\']", r"\\$0")
        for char, escape_code in _ESCAPES.items():
            text = replace(text, lit(char), lit(f"\\{escape_code}"))
    else:
        text = value.cast("string")
    literal = (
        text
        if isinstance(field.type, NumericType)
        else concat(lit("'"), text, lit("'"))
    )
    return coalesce(literal, lit("NULL"))


def _parse_sql_literal(field: Field, token: Column) -> Column:
    """Parse a string or numeric literal as the field's type. Return null for any other token."""
    text = substr(token, lit(2), length(token) - 2)
    if isinstance(field.type, StringType):
        text = when(
            token.contains("\\") | token.contains("''"), _unescape(text)
        ).otherwise(text)
    return parse_text(
        field, when(token.startswith("'"), text).when(token.rlike(r"\A[-+.0-9]"), token)
    )


def _unescape(text: Column) -> Column:
    # Split on escaped backslashes first so that every remaining backslash starts an escape sequence.
    def decode(segment: Column) -> Column:
        for char, escape_code in _ESCAPES.items():
            segment = replace(segment, lit(f"\\{escape_code}"), lit(char))
        return regexp_replace(segment, r"(?s)\\([^%_])|'(')", "$1$2")

    return array_join(transform(split(text, r"\\\\"), decode), "\\")
