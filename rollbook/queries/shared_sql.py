"""DuckDB reference SQL for the extraction steps, written for readability rather than performance."""

PRINT_COLUMNS_SQL = "school_name, address, phone_number, charter_type, grade_levels, sqrp_rating, school_profile_url"

LINE_IS_UPPER_SQL = (
    r"regexp_matches(line, '\p{Lu}') AND NOT regexp_matches(line, '[\p{Ll}\p{Lt}]')"
)

_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def pattern(regex: str) -> str:
    r"""Return `regex` as a Unicode-aware SQL literal, since DuckDB's `\d` and `\s` match only ASCII."""
    unicode_regex = (
        regex.replace(r"[^/\s]", f"[^/{_WHITESPACE_CHARS}]")
        .replace(r"\s", f"[{_WHITESPACE_CHARS}]")
        .replace(r"\d", r"\p{Nd}")
    )
    return f"'{unicode_regex}'"


def build_strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from `expr`."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def upper(expr: str) -> str:
    """Return SQL that uppercases `expr`, expanding sharp s to `SS` because DuckDB only maps characters one-to-one."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def build_line_type_sql(lenient: bool = False) -> str:
    """Return a CASE expression that classifies the `line` column by line type."""
    phone_regex = r"\(\d{3}\)\s?\d{3}-\d{4}" if lenient else r"\(\d{3}\)\s\d{3}-\d{4}"
    address_regex = (
        r"^\d+.+?[A-Z]{2}\s\d{5}(-\d{4})?$"
        if lenient
        else r"^\d+.+?IL\s\d{5}(-\d{4})?$"
    )
    url_regex = r"^https://www\.schools\.example/school/[^/\s]"
    grades_regex = r"^((PK|K|\d+)\s?-\s?\d+|N/A)$"
    rating_regex = r"^(Level\s\d\+?|Not Applicable|Inability to Rate)$"
    return f"""CASE
        WHEN regexp_matches(line, {pattern(phone_regex)}) THEN 'phone'
        WHEN regexp_matches(line, {pattern(address_regex)}) THEN 'address'
        WHEN regexp_matches(line, {pattern(url_regex)}) THEN 'url'
        WHEN line = 'Charter' THEN 'charter_type'
        WHEN regexp_matches(line, {pattern(grades_regex)}) THEN 'grade_levels'
        WHEN regexp_matches(line, {pattern(rating_regex)}) THEN 'sqrp_rating'
        WHEN starts_with(line, 'SQRP Rating:') THEN 'sqrp_rating_line'
        WHEN starts_with(line, 'School Profile:') THEN 'profile_line'
        ELSE 'unknown' END"""


_REPAIRS_CTE = rf"""
unglued AS (SELECT * REPLACE (regexp_replace(line, '(\p{{Nd}})Charter$', '\1') AS line) FROM cleaned),
link_marks AS (
    SELECT *, lead(line) OVER w AS next_line,
        coalesce({build_line_type_sql()} IN ('url', 'profile_line') AND line LIKE '%-'
                 AND regexp_matches(lead(line) OVER w, '^[a-z0-9-]+/$'), false) AS absorbs
    FROM unglued WINDOW w AS (PARTITION BY doc_id ORDER BY page_no, line_no)),
whole_links AS (
    SELECT doc_id, page_no, line_no, IF(absorbs, line || next_line, line) AS line FROM link_marks
    QUALIFY NOT lag(absorbs, 1, false) OVER (PARTITION BY doc_id ORDER BY page_no, line_no)),
name_marks AS (
    SELECT *, lead(line) OVER w AS next_line,
        coalesce(kind = 'unknown' AND length(line) >= 35
                 AND lead(kind) OVER w = 'unknown' AND lead(kind, 2) OVER w = 'address', false) AS absorbs
    FROM (SELECT *, {build_line_type_sql()} AS kind FROM whole_links)
    WINDOW w AS (PARTITION BY doc_id ORDER BY page_no, line_no)),
repaired AS (
    SELECT doc_id, page_no, line_no, IF(absorbs, line || ' ' || next_line, line) AS line FROM name_marks
    QUALIFY NOT lag(absorbs, 1, false) OVER (PARTITION BY doc_id ORDER BY page_no, line_no)),"""


def build_extraction_cte(
    pages_relation: str = "printout_pages",
    lenient: bool = False,
    repaired: bool = False,
) -> str:
    """Return a WITH clause that derives `records` from `pages_relation`, with one CTE per extraction step."""
    page_number_regex = pattern(r"^\d+/\d+$")
    date_regex = pattern(r"^\d+/\d+/\d+")
    is_date = (
        f"regexp_matches(line, {date_regex})"
        if lenient
        else "starts_with(line, '7/4/25')"
    )
    is_heading = "false" if lenient else LINE_IS_UPPER_SQL
    last_value_exprs = ", ".join(
        f"coalesce(last(value ORDER BY page_no, line_no) FILTER (field = '{field}'), '') AS {field}"
        for field in PRINT_COLUMNS_SQL.split(", ")
        if field != "charter_type"
    )
    return f"""WITH
good AS (SELECT DISTINCT doc_id, page_no, text FROM {pages_relation} WHERE error IS NULL AND text IS NOT NULL),
pieces AS (
    SELECT doc_id, page_no, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM good)),
lines AS (
    SELECT *, CASE
        WHEN line = '' THEN 'blank'
        WHEN contains(line, 'Privacy - Terms') THEN 'legal'
        WHEN contains(line, 'Find a Charter School') THEN 'title'
        WHEN contains(line, 'Example League of Charter Schools') THEN 'owner'
        WHEN regexp_matches(line, {page_number_regex}) THEN 'page_number'
        WHEN contains(line, 'https://www.schools.example/find-a-charter-school/?') THEN 'search_url'
        WHEN {is_date} THEN 'date'
        WHEN contains(line, 'Results') AND len(string_split(line, ' ')) <= 3 THEN 'banner' END AS reason
    FROM (SELECT * REPLACE ({build_strip_sql("line")} AS line) FROM pieces)),
cleaned AS (SELECT doc_id, page_no, line_no, line FROM lines WHERE reason IS NULL),{_REPAIRS_CTE if repaired else ""}
classified AS (
    SELECT *, line_type = 'unknown' AND length(line) > 10 AND NOT ({is_heading}) AS is_start
    FROM (SELECT *, {build_line_type_sql(lenient)} AS line_type FROM {"repaired" if repaired else "cleaned"})),
routed AS (
    SELECT doc_id, page_no, line_no,
        sum(is_start::INT) OVER (PARTITION BY doc_id ORDER BY page_no, line_no)::BIGINT AS record_no,
        CASE WHEN is_start THEN 'school_name'
             WHEN line_type = 'phone' THEN 'phone_number'
             WHEN line_type IN ('address', 'grade_levels') THEN line_type
             WHEN line_type IN ('sqrp_rating', 'sqrp_rating_line') THEN 'sqrp_rating'
             WHEN line_type IN ('url', 'profile_line') THEN 'school_profile_url' END AS field,
        CASE WHEN line_type = 'sqrp_rating_line' THEN {build_strip_sql("replace(line, 'SQRP Rating:', '')")}
             WHEN line_type = 'profile_line' THEN {build_strip_sql("replace(line, 'School Profile:', '')")}
             WHEN field IS NOT NULL THEN line END AS value
    FROM classified),
assembled AS (
    SELECT doc_id, record_no, min(page_no) AS first_page, first(line_no ORDER BY page_no, line_no) AS first_line,
        'Charter' AS charter_type, {last_value_exprs}
    FROM routed WHERE field IS NOT NULL GROUP BY doc_id, record_no),
records AS (SELECT doc_id, record_no, {PRINT_COLUMNS_SQL} FROM assembled WHERE record_no > 0 AND address != '')
"""


EXTRACTION_CTE = build_extraction_cte()

FORM_FEED_PAGES_SQL = """(
    WITH files AS (
        SELECT path, modified_at, regexp_replace(hex(content), '..', '\\0 ', 'g') AS bytes FROM printout_files),
    pieces AS (
        SELECT path, modified_at, generate_subscripts(parts, 1)::INT AS page_no, unnest(parts) AS piece
        FROM (SELECT *, string_split(bytes, '0C ') AS parts FROM files WHERE bytes != '' AND bytes NOT LIKE '%00 %'))
    SELECT path AS doc_id, modified_at, page_no, try(decode(unhex(replace(piece, ' ', '')))) AS text, NULL AS error
    FROM pieces)"""
