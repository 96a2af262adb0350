"""What the queries of this package return, in DuckDB's SQL. The tests compare the two."""

from candlemill.functions.text import MISSING_TOKENS
from candlemill.sources.queries import KNOWN_COLUMNS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def missing_to_null(text: str) -> str:
    """SQL that turns missing-value tokens into null."""
    return f"CASE WHEN {text} NOT IN ({_MISSING_TOKENS_SQL}) THEN {text} END"


def _extract_field(name: str) -> str:
    return (
        missing_to_null(f"fields[list_position(header_names, '{name}')]")
        + f' AS "{name}"'
    )


def _parse_date(text: str) -> str:
    shape = r"\d{4}-\d\d-\d\d"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') AND {text} > '0001' THEN try_cast({text} AS DATE) END"


def _parse_number(text: str, sql_type: str = "DOUBLE") -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') THEN try_cast({text} AS {sql_type}) END"


KEY_DATE = _parse_date("object_key[1:10]")

FILES_WITH_LINE_COUNTS = f"""
SELECT *, {KEY_DATE} AS key_date,
       (SELECT count(*) FROM feed_lines AS l
        WHERE l.file_id = f.file_id AND f.header_line IS NOT NULL) AS data_lines
FROM feed_files AS f"""

_TEXT_LINES = f"""
WITH split AS (
    SELECT object_key, last_modified, line_text, string_split(header_line, field_sep) AS header_names,
           list_transform(
               CASE field_sep
                   WHEN ',' THEN regexp_extract_all(line_text || ',', '((?:"[^"]*")+|[^,]*),', 1)
                   ELSE regexp_extract_all(line_text || ';', '((?:"[^"]*")+|[^;]*);', 1) END,
               lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM feed_lines JOIN feed_files USING (file_id)
    WHERE header_line IS NOT NULL AND trim(line_text, ' ') <> '')
SELECT object_key, {", ".join(map(_extract_field, KNOWN_COLUMNS))},
       last_modified, line_text, len(fields) > len(header_names) AS too_many
FROM split"""

PARSED_LINES = f"""
WITH typed AS (
    SELECT *, {_parse_date('"Date"')} AS trade_date,
           {_parse_number("StartPrice")} AS start_price, {_parse_number("EndPrice")} AS end_price,
           {_parse_number("MinPrice")} AS min_price, {_parse_number("MaxPrice")} AS max_price,
           {_parse_number("TradedVolume", "DECIMAL(38, 19)")} AS units
    FROM ({_TEXT_LINES}))
SELECT object_key, {KEY_DATE} AS key_date, last_modified, line_text,
       "ISIN" AS isin, "Mnemonic" AS mnemonic, trade_date, "Time" AS bar_time,
       start_price, end_price, min_price, max_price, TradingPhase AS trading_phase,
       CASE WHEN units = trunc(units) THEN try_cast(units AS BIGINT) END AS traded_volume,
       CASE WHEN too_many THEN 'too_many_fields'
            WHEN "Date" IS NOT NULL AND trade_date IS NULL THEN 'bad_date'
            WHEN list_count([StartPrice, EndPrice, MinPrice, MaxPrice])
                 > list_count([start_price, end_price, min_price, max_price]) THEN 'bad_price'
            WHEN TradedVolume IS NOT NULL AND traded_volume IS NULL THEN 'bad_volume' END AS reason
FROM typed"""

READABLE_DATED_LINES = (
    f"SELECT * FROM ({PARSED_LINES}) WHERE reason IS NULL AND key_date IS NOT NULL"
)

FILE_MANIFEST = """
WITH all_lines AS (
    SELECT file_id, line_text FROM feed_lines UNION ALL SELECT file_id, header_line FROM feed_files)
SELECT prefix, object_key,
       sum(CASE WHEN header_line IS NULL THEN 0
                WHEN charset_name = 'utf-8' THEN strlen(line_text) + 1
                ELSE length(line_text) + 1 END)::BIGINT AS size_bytes
FROM feed_files JOIN all_lines USING (file_id)
     JOIN (VALUES ('2022-'), ('2022-04-13'), ('legacy/'), ('no-prefix/')) AS prefixes(prefix)
       ON starts_with(object_key, prefix)
GROUP BY ALL"""

CSV_SCAN = f"""
SELECT * EXCLUDE (last_modified, line_text, too_many) FROM ({_TEXT_LINES}) WHERE NOT too_many"""

DATE_RANGE_SCAN = f"""
SELECT object_key, isin AS "ISIN", mnemonic AS "Mnemonic", trade_date AS "Date", bar_time AS "Time",
       start_price AS StartPrice, end_price AS EndPrice, min_price AS MinPrice,
       max_price AS MaxPrice, traded_volume AS TradedVolume
FROM ({READABLE_DATED_LINES}) WHERE key_date BETWEEN DATE '2022-04-03' AND DATE '2022-05-07'"""

DELIVERED_DATES = f"""
SELECT "Date" AS date_text, count(*) AS lines, {_parse_date('"Date"')} AS parsed_date
FROM ({CSV_SCAN}) GROUP BY ALL"""

BARS_OF_BOTH_FEEDS = f"""
SELECT isin, mnemonic, trade_date, bar_time, start_price, end_price, min_price, max_price,
       traded_volume, received_at, object_key
FROM (SELECT * FROM minute_bars UNION ALL BY NAME SELECT * FROM ({READABLE_DATED_LINES}))"""
