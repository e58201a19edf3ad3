"""The three daily extracts from the receivables system, which share one landing area."""

from __future__ import annotations

from wharfinger.feeds.spec import Feed, FileLayout, Lookback, FileNameRule
from wharfinger.sources.delimited import Dialect

EXTRACTION_DATE_COL = "extraction_date"
ITEM_KEY_COL = "item_technical_number"
ACTION_KEY_COL = "unique_action_code"
COMPANY_KEY_COL = "technical_company_number"
BUYER_KEY_COL = "technical_buyer_code"
UNIT_COL = "payment_center_entity_code"
INITIAL_AMOUNT_COL = "initial_amount_including_taxes_in_accounting_currency_usd"
BALANCE_COL = "remaining_amount_in_accounting_currency_"

# In priority order: a file is routed by the first of these keywords that its name contains.
_ROUTING_KEYWORDS = ("Transaction", "Actions", "KPI")

# Source columns for each extract, in raw table order. Row hashes depend on this order.
_TRANSACTION_COLUMNS = (
    "extraction_date",
    "record_type",
    "technical_buyer_code",
    "functional_buyer_code",
    "technical_payment_center_code",
    "functional_payment_center_code",
    "payment_center_entity_code",
    "payment_center_entity_name",
    "item_technical_number",
    "item_functional_number",
    "item_date",
    "due_date",
    "item_currency",
    "debit_or_credit",
    "initial_amount_including_taxes_in_transaction_currency",
    "initial_amount_including_taxes_in_accounting_currency_usd",
    "remaining_amount_in_transaction_currency_",
    "remaining_amount_in_accounting_currency_",
    "latest_balance_change_technical_date",
    "latest_balance_change_payment_receipt_date",
    "balance_to_zero_technical_date",
    "balance_to_zero_payment_receipt_date",
    "item_reference",
    "method_of_payment_code",
    "method_of_payment_label",
    "order_number",
    "order_date",
    "statement_number",
    "rejected_payment_date",
    "item_assignment_code_1",
    "item_assignment_code_2",
    "item_assignment_code_3",
    "item_assignment_code_4",
    "item_assignment_code_5",
    "item_assignment_code_6",
    "item_assignment_code_7",
    "item_assignment_code_8",
    "item_assignment_code_9",
    "item_assignment_code_10",
    "initial_amount_without_taxes_in_transaction_currency",
    "initial_amount_without_taxes_in_accounting_currency",
    "remaining_amount_without_taxes_in_transaction_currency",
    "remaining_amount_without_taxes_in_accounting_currency",
    "item_local_currency_code",
    "initial_amount_in_local_currency",
    "remaining_amount_in_local_currency",
    "initial_amount_without_taxes_in_local_currency",
    "remaining_amount_without_taxes_in_local_currency",
    "can_be_leader_invoice",
    "is_leading_invoice",
    "status_code",
    "status_internal_name",
    "sub_status_code",
    "sub_status_internal_name",
    "status_date",
    "status_resolver",
    "promise_of_payment_date",
    "status_details",
    "status_updated_by",
    "comment_date",
    "comment_author",
    "comment",
    "next_action_code",
    "next_action_date",
    "collector_in_charge",
    "primary_cpa_contact_name",
    "primary_cpa_contact_email",
    "primary_cpa_contact_phone",
    "items_late_delays",
    "payment_center_name",
    "buyer_name",
    "cpa_assignment_code_1",
    "cpa_assignment_code_2",
    "cpa_assignment_code_3",
    "cpa_assignment_code_4",
    "cpa_assignment_code_5",
    "cpa_assignment_code_6",
    "cpa_assignment_code_7",
    "cpa_assignment_code_8",
    "cpa_assignment_code_9",
    "cpa_assignment_code_10",
    "item_clearing_date",
    "cpa_collection_sidegroup_code",
    "cpa_collection_sidegroup_name",
    "last_completed_workflow_action_code",
    "last_completed_workflow_action_name",
    "last_completed_workflow_action_completed_date",
    "workflow_code",
    "workflow_name",
)

_ACTION_COLUMNS = (
    "extraction_date",
    "technical_company_code",
    "unique_action_code",
    "collector_in_charge",
    "action_code",
    "action_label",
    "origin",
    "creation_date",
    "expected_date",
    "effective_date",
    "view_date",
    "action_type",
    "media_type",
    "details",
    "auto",
    "state",
    "action_by",
    "cancellation_reason",
    "action_amount",
)

_KPI_COLUMNS = (
    "extraction_date",
    "technical_company_number",
    "company_name",
    "currency",
    "dso_days",
    "credit_limit",
    "risk_class",
    "number_of_calls",
)


def _build_extract_feed(
    keyword: str,
    raw_table: str,
    columns: tuple[str, ...],
    entity_key: str,
    quoted: bool = True,
    widens: bool = False,
) -> Feed:
    record_key = (EXTRACTION_DATE_COL, entity_key)
    return Feed(
        target=keyword,
        area="receivables",
        raw_table=raw_table,
        columns=columns,
        names=FileNameRule(
            contains=keyword,
            without=_ROUTING_KEYWORDS[: _ROUTING_KEYWORDS.index(keyword)],
        ),
        lookback=Lookback(days=20),
        layout=FileLayout(
            Dialect(";", quoted),
            dots_to_underscores=True,
            required=record_key,
            rejects_long_records=True,
        ),
        record_key=record_key,
        widens=widens,
    )


# Invoice comments contain stray quotes, so the transaction extract is written without quoting.
TRANSACTION_FEED = _build_extract_feed(
    "Transaction", "raw_transactions", _TRANSACTION_COLUMNS, ITEM_KEY_COL, quoted=False
)
ACTION_FEED = _build_extract_feed(
    "Actions", "raw_actions", _ACTION_COLUMNS, ACTION_KEY_COL
)
KPI_FEED = _build_extract_feed(
    "KPI", "raw_kpi", _KPI_COLUMNS, COMPANY_KEY_COL, widens=True
)

RECEIVABLES_FEEDS = (TRANSACTION_FEED, ACTION_FEED, KPI_FEED)
