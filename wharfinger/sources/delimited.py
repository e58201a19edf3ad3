"""Parse delimited text in the JVM: records, fields, null tokens and column names.

All functions take and return SQL expressions, so they can be used inside array lambdas.

Spark's CSV source is unsuitable: it matches columns across files by position, has no record
numbers, and does not distinguish too few fields from too many. All regex quantifiers here are
possessive, so matching runs in linear time and needs no stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from wharfinger.functions.sql import literal, literal_list

# Values in delivered files that mean null when they make up the entire field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


@dataclass(frozen=True)
class Dialect:
    """Rules for splitting text into records and fields.

    With ``quoted``, a field that starts with ``"`` may contain separators, line breaks and ``""``, and a
    quote anywhere else is literal. Without it, every quote is literal. Records end at LF or CRLF, or at
    a custom ``line_break`` in unquoted text. The end of the text is treated as LF.
    """

    separator: str
    quoted: bool = True
    line_break: str = "\n"

    def lines(self, text: str) -> str:
        """Split a file's text into non-empty records, one string each."""
        if self.quoted:
            field_pattern = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^{self._escaped}\r\n]++|\r(?!\n|\z))*+'
            record_pattern = (
                rf"(?!\r?(?:\n|\z)){field_pattern}(?:{self._escaped}{field_pattern})*+"
            )
            return f"regexp_extract_all({text}, {literal(record_pattern)}, 0)"
        if self.line_break == "\n":
            text = rf"replace({text} || '\n', '\r\n', '\n')"
        return f"array_remove(split({text}, {literal(self.line_break)}), '')"

    def ends_inside_quotes(self, line: str) -> str:
        """Check for an unclosed quoted field. It consumes the rest of the file, so pass the last line."""
        closed_pattern = (
            rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{self._escaped}]*+{self._escaped}'
        )
        unclosed_pattern = rf'^(?:{closed_pattern})*+"{_QUOTED_CONTENT_PATTERN}\z'
        return f"{line} RLIKE {literal(unclosed_pattern)}" if self.quoted else "false"

    def fields(self, line: str, limit: str = "-1") -> str:
        """Split a record into fields, removing enclosing quotes and unescaping doubled quotes.

        With a ``limit``, the last element may be the unsplit remainder of the record.
        """
        unquoted_fields = (
            f"transform({self._raw_fields(line)}, field -> {_unquote('field')})"
        )
        return self._if_quotes(
            line, unquoted_fields, f"split({line}, {literal(self._escaped)}, {limit})"
        )

    def width(self, line: str) -> str:
        """Count a record's fields more cheaply than by splitting it."""
        fast_path_sql = f"octet_length({line}) - octet_length(replace({line}, {literal(self.separator)})) + 1"
        return self._if_quotes(
            line, f"array_size({self._raw_fields(line)})", fast_path_sql
        )

    @property
    def _escaped(self) -> str:
        return "\\" + self.separator

    def _if_quotes(self, line: str, quote_aware_sql: str, fast_path_sql: str) -> str:
        return (
            f"""if(contains({line}, '"'), {quote_aware_sql}, {fast_path_sql})"""
            if self.quoted
            else fast_path_sql
        )

    def _raw_fields(self, line: str) -> str:
        field_pattern = (
            rf'((?:"{_QUOTED_CONTENT_PATTERN}")?+[^{self._escaped}]*+){self._escaped}'
        )
        return f"regexp_extract_all({line} || {literal(self.separator)}, {literal(field_pattern)}, 1)"


def null_if_token(field: str) -> str:
    """Replace a field with null if it exactly matches one of ``NULL_TOKENS``."""
    return f"if({field} IN {literal_list(NULL_TOKENS)}, NULL, {field})"


def normalize_column_name(heading: str, dots_to_underscores: bool = False) -> str:
    """Normalize a header field to a column name: ``Doc ID (vendor)`` becomes ``doc_id_vendor``.

    Nothing is trimmed, so a trailing space becomes a trailing underscore.
    """
    name_sql = f"replace(replace(lower({heading}), ' ', '_'), '#_', 'number_of_')"
    separators = "-." if dots_to_underscores else "-"
    return f"translate({name_sql}, '{separators}()/', '{'_' * len(separators)}')"


def strip(text: str) -> str:
    """Strip all leading and trailing whitespace; ``trim`` removes only spaces."""
    pattern = (
        rf"^{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
    )
    return f"regexp_replace({text}, {literal(pattern)}, '')"


def _unquote(field: str) -> str:
    quoted_pattern = literal(f'^"({_QUOTED_CONTENT_PATTERN})"')
    content_sql = f"""replace(regexp_extract({field}, {quoted_pattern}), '""', '"')"""
    return f"""if(startswith({field}, '"'), {content_sql} || regexp_replace({field}, {quoted_pattern}, ''), {field})"""
