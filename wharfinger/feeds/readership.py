"""The five readership feeds, each containing one vendor's read events for research reports."""

from __future__ import annotations

from wharfinger.feeds.spec import Feed, FileLayout, Lookback, FileNameRule
from wharfinger.functions.times import MONTH_NAMES
from wharfinger.sources import archives
from wharfinger.sources.delimited import Dialect, strip

# Source columns for each vendor, in raw table order.
_A_COLUMNS = (
    "contributor_provided_id",
    "wire_number",
    "class_number",
    "customer_number",
    "customer_name",
    "firm_number",
    "uuid",
    "user_name",
    "business_email",
    "customer_country",
    "customer_state",
    "customer_city",
    "transaction_id",
    "primary_supplied_tickers",
    "authors",
    "title",
    "post_date",
    "transaction_date",
)

_B_COLUMNS = (
    "raw_doc_id",
    "id1",
    "id2",
    "divisionname",
    "name",
    "useremail",
    "id3",
    "viewed_datetime",
    "title",
    "category",
)

_C_COLUMNS = (
    "datetime_read",
    "platform",
    "reader_id_vendor",
    "reader_name",
    "e_mail",
    "phone",
    "parent_firm_id_vendor",
    "parent_firm_name",
    "firm_id_vendor",
    "firm_name",
    "firm_address",
    "firm_city",
    "firm_state",
    "firm_country",
    "doc_id_contributor",
    "doc_id_vendor",
    "readership_event_id_vendor",
    "datetime_published",
    "datetime_received",
    "report_title",
    "primary_issuer_ticker",
    "primary_issuer_name",
    "primary_analyst_code_contributor",
    "primary_analyst_code_vendor",
    "primary_analyst_name",
    "number_of_pages_in_report",
    "report_purpose",
    "report_focus",
    "asset_class",
    "asset_type",
    "primary_industry_code_vendor",
    "primary_industry_name_vendor",
    "security_type",
    "discipline",
    "research_approach",
    "periodicity",
    "region",
    "country",
    "compilation_indicator",
)

_D_COLUMNS = (
    "id",
    "event_date",
    "account_name",
    "user_name",
    "email",
    "doc_id",
    "document_posted_date",
    "headline",
    "analyst",
    "pb_id",
    "account_type",
    "account_status",
)

_E_COLUMNS = (
    "vendor_doc_id",
    "local_doc_id",
    "headline",
    "number_of_pages",
    "ticker",
    "industry",
    "country",
    "analyst",
    "vendor_analyst_id",
    "local_analyst_id",
    "published_date",
    "viewed_date",
    "client_name",
    "client_company_id",
    "user_name",
    "unique_id",
    "user_job_role",
    "user_division",
    "user_email",
    "user_phone",
    "user_address",
    "user_city",
    "user_state",
    "user_country",
    "client_address",
    "client_city",
    "client_state",
    "client_country",
    "client_type",
    "delivery",
    "transaction_id",
)

_SHEET_DIALECT = Dialect(
    archives.CELL_BREAK, quoted=False, line_break=archives.ROW_BREAK
)


def mend_split_title(fields: str) -> str:
    """Return SQL that repairs feed b's fields when an unquoted pipe splits the title and shifts the category."""
    title_index = _B_COLUMNS.index("title")
    left, right, category = (
        f"get({fields}, {title_index + offset})" for offset in range(3)
    )
    joined_title = f"array_join(array({strip(left)}, {right}), ':', '')"
    return f"if({category} IS NULL, {fields}, concat(slice({fields}, 1, {title_index}), array({joined_title}, {category})))"


FEED_A = Feed(
    target="a",
    area="a",
    raw_table="raw_reads_a",
    columns=_A_COLUMNS,
    names=FileNameRule(contains="readership"),
    lookback=Lookback(days=7, inclusive=True),
    layout=FileLayout(Dialect(",")),
)

FEED_B = Feed(
    target="b",
    area="b",
    raw_table="raw_reads_b",
    columns=_B_COLUMNS,
    names=FileNameRule(),
    lookback=Lookback(days=7, inclusive=True),
    layout=FileLayout(
        Dialect("|"),
        unpack=archives.first_member_text,
        fixed_names=_B_COLUMNS,
        spare_fields=1,
        mend=mend_split_title,
    ),
)

FEED_C = Feed(
    target="c",
    area="c",
    raw_table="raw_reads_c",
    columns=_C_COLUMNS,
    names=FileNameRule(),
    lookback=Lookback(days=7),
    layout=FileLayout(
        _SHEET_DIALECT,
        unpack=archives.first_sheet_text,
        header_markers=("Date/time read",),
        # The firm and report location columns share header names, so disambiguate them by position.
        names_by_position={
            10: "firm_address",
            11: "firm_city",
            12: "firm_state",
            13: "firm_country",
        },
        sparse=True,
    ),
)

FEED_D = Feed(
    target="d",
    area="d",
    raw_table="raw_reads_d",
    columns=_D_COLUMNS,
    # Exclude directory entries, and roll-up files that duplicate the reads in the daily files.
    names=FileNameRule(
        blocked_names=(".", "..", "HistoricalEquityResearch_stats.csv"),
        blocked_suffixes=(".dat",),
        blocked_words=MONTH_NAMES,
    ),
    lookback=Lookback(days=7, inclusive=True),
    layout=FileLayout(Dialect(",")),
)

FEED_E = Feed(
    target="e",
    area="e",
    raw_table="raw_reads_e",
    columns=_E_COLUMNS,
    names=FileNameRule(),
    lookback=Lookback(days=7),
    layout=FileLayout(
        _SHEET_DIALECT,
        unpack=archives.first_sheet_text,
        header_markers=("Vendor Doc ID", "Group Doc ID"),
        # Both header markers name the same column. The dropped columns are print layout spacers.
        names_by_position={
            0: "vendor_doc_id",
            1: None,
            4: None,
            5: None,
            7: None,
            11: None,
        },
        sparse=True,
    ),
)

READERSHIP_FEEDS = (FEED_A, FEED_B, FEED_C, FEED_D, FEED_E)
