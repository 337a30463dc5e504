"""Rule sets and column layouts for the charter-school directory."""

from rollbook.rules import (
    ItemField,
    LineRule,
    ListRules,
    NoiseRule,
    RepairRules,
    TextRules,
    banner_with,
    containing,
    equal_to,
    matching,
    matching_fully,
    name_like,
    starting_with,
)

SITE_URL = "https://www.schools.example"
PROFILE_PATH = "/school/"

# CSV header for records extracted from printouts. The record column names are the lowercase equivalents.
PRINT_HEADER = (
    "School_Name",
    "Address",
    "Phone_Number",
    "Charter_Type",
    "Grade_Levels",
    "SQRP_Rating",
    "School_Profile_URL",
)
PRINT_FIELDS = tuple(name.lower() for name in PRINT_HEADER)

# CSV header and column names for records scraped from web pages.
WEB_FIELDS = ("name", "link", "address", "phone", "grades", "charter", "network")

# Maps each scraped field to its column name in the schema shared with printed records.
WEB_TO_COMMON_FIELDS = {
    "name": "school_name",
    "link": "school_profile_url",
    "address": "address",
    "phone": "phone_number",
    "grades": "grade_levels",
    "charter": "charter_type",
    "network": "network",
}
COMMON_FIELDS = (*PRINT_FIELDS, "network")

# Regex for each field's format in the printed directory.
FIELD_FORMATS = {
    "address": r"\d+.+?IL\s\d{5}(-\d{4})?",
    "phone_number": r"\(\d{3}\)\s\d{3}-\d{4}",
    "charter_type": r"Charter",
    "grade_levels": r"(PK|K|\d+)\s?-\s?\d+|N/A",
    "sqrp_rating": r"Level\s\d\+?|Not Applicable|Inability to Rate",
    "school_profile_url": r"https://www\.schools\.example/school/[^/\s]+/?",
}

TOP_GRADE_RANGES_LIMIT = 10

PRINTED_DIRECTORY_RULES = TextRules(
    # The headers, footers and banners that a browser prints around the entries.
    noise=(
        NoiseRule("blank", equal_to("")),
        NoiseRule("legal", containing("Privacy - Terms")),
        NoiseRule("title", containing("Find a Charter School")),
        NoiseRule("owner", containing("Example League of Charter Schools")),
        NoiseRule("page_number", matching_fully(r"\d+/\d+", having="/")),
        NoiseRule("search_url", containing(f"{SITE_URL}/find-a-charter-school/?")),
        NoiseRule("date", starting_with("7/4/25")),
        NoiseRule("banner", banner_with("Results", max_spaces=2)),
    ),
    # The line types within an entry, in order of precedence.
    lines=(
        LineRule(
            "phone", matching(FIELD_FORMATS["phone_number"], having="("), "phone_number"
        ),
        LineRule(
            "address", matching_fully(FIELD_FORMATS["address"], having="IL"), "address"
        ),
        LineRule(
            "url",
            matching("^" + FIELD_FORMATS["school_profile_url"], having=SITE_URL),
            "school_profile_url",
        ),
        LineRule("charter_type", equal_to("Charter")),
        LineRule(
            "grade_levels",
            matching_fully(FIELD_FORMATS["grade_levels"]),
            "grade_levels",
        ),
        LineRule(
            "sqrp_rating", matching_fully(FIELD_FORMATS["sqrp_rating"]), "sqrp_rating"
        ),
        LineRule(
            "sqrp_rating_line",
            starting_with("SQRP Rating:"),
            "sqrp_rating",
            label="SQRP Rating:",
        ),
        LineRule(
            "profile_line",
            starting_with("School Profile:"),
            "school_profile_url",
            label="School Profile:",
        ),
    ),
    opens_record=name_like(longer_than=10),
    fields=PRINT_FIELDS,
    required=("school_name", "address"),
    defaults=(("charter_type", "Charter"),),
    details=(
        "phone",
        "charter_type",
        "grade_levels",
        "sqrp_rating",
        "sqrp_rating_line",
    ),
    totals=(("with_phone", "phone_number"), ("with_rating", "sqrp_rating")),
    rankings=(("grade_levels", TOP_GRADE_RANGES_LIMIT), ("sqrp_rating", None)),
)

# Accepts any state, any print date, phone numbers without a space and uppercase names.
LENIENT_DIRECTORY_RULES = PRINTED_DIRECTORY_RULES.edited(
    address=matching_fully(r"\d+.+?[A-Z]{2}\s\d{5}(-\d{4})?"),
    phone=matching(r"\(\d{3}\)\s?\d{3}-\d{4}", having="("),
    date=matching(r"^\d+/\d+/\d+", having="/"),
    opens_record=name_like(longer_than=10, allow_upper_case=True),
)

DIRECTORY_REPAIR_RULES = RepairRules(
    glued_word="Charter",
    glued_after=r"\d",
    link_types=("url", "profile_line"),
    link_tail=r"[a-z0-9-]+/",
    wrap_width=35,
    after_name_type="address",
)

# CSS selectors for the listing page.
WEB_DIRECTORY_RULES = ListRules(
    containers=(".schools-list",),
    items=("li",),
    fields=(
        ItemField("name", ("a",)),
        ItemField("link", ("a",), attribute="href"),
        ItemField("address", ("div.address",)),
        ItemField("phone", ("div.phone",)),
        ItemField("grades", ("div.grades",), label="Grades Served:"),
        ItemField("charter", ("div.charter",), label="Charter Type:"),
        ItemField("network", ("div.network",), label="Network:"),
    ),
)

NAVIGATION_MENU_RULES = ListRules(
    containers=("nav",),
    items=("li",),
    fields=(
        ItemField("name", ("a",)),
        ItemField("link", ("a",), attribute="href"),
        ItemField("item_text"),
    ),
)
