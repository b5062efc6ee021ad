"""Extract links, category tags, redirects and visible text from wiki markup."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    instr,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    substr,
    substring_index,
    when,
)

from pagesift.functions.arrays import let

# Wiki markup patterns.
_LINK = r"\[\[(?!Category:)([^\[\]]*+)\]\]"
_CATEGORY_TAG = r"\[\[Category:([^\[\]|]++)(?:\|[^\[\]]*+)?\]\]"
_CATEGORY_LINK = r"\[\[Category:[^\[\]]*+\]\]"
_LINK_AND_LAST_PART = r"\[\[(?=[^\[\]]*+\]\])(?:[^\[\]]*\|)?([^\[\]|]*+)\]\]"
_REDIRECT = r"\A(?i:#REDIRECT) *\[\[([^\[\]]*+)\]\]"
_COMMENT = r"(?s)<!--.*?-->"
_FOOTNOTE = r"(?s)<ref>.*?</ref>"
_INNERMOST_TEMPLATE = r"\{\{[^{}]*+\}\}"
CATEGORY_PREFIX = "Category:"


def links(content: Column | str) -> Column:
    """Extract the inner text of all ``[[...]]`` links in order, excluding category tags."""
    return regexp_extract_all(content, lit(_LINK))


def link_target(inner_text: Column | str) -> Column:
    """Extract the target title from a link's inner text, dropping the section and label."""
    return substring_index(substring_index(inner_text, "|", 1), "#", 1)


def link_label(inner_text: Column | str) -> Column:
    """Return a link's inner text after the first ``|``, or all of it if there is no ``|``."""
    return substr(inner_text, instr(inner_text, "|") + 1)


def categories(content: Column | str) -> Column:
    """Extract the distinct category names from a page's tags."""
    return array_distinct(regexp_extract_all(content, lit(_CATEGORY_TAG)))


def redirect_target(content: Column | str) -> Column:
    """Return the target title of a redirect, or null if the page is not a redirect."""
    is_redirect = regexp_like(content, lit(_REDIRECT))
    return when(is_redirect, link_target(regexp_extract(content, _REDIRECT, 1)))


def visible_text(content: Column | str) -> Column:
    """Replace comments, footnotes, templates and category tags with spaces, and links with their labels."""
    text = _strip_templates(
        regexp_replace(regexp_replace(content, _COMMENT, " "), _FOOTNOTE, " ")
    )
    # Replace each category tag with a blank link so that surrounding brackets aren't parsed as a link.
    return regexp_replace(
        regexp_replace(text, _CATEGORY_LINK, "[[ ]]"), _LINK_AND_LAST_PART, "$1"
    )


def _strip_templates(content: Column) -> Column:
    """Remove templates nested to any depth, innermost first, until a pass changes nothing."""

    def make_state(text: Column, length_before: Column) -> Column:
        return struct(text.alias("text"), length_before.alias("length_before"))

    def strip_innermost(acc: Column, _: Column) -> Column:
        size = octet_length(acc["text"])
        next_state = make_state(
            regexp_replace(acc["text"], _INNERMOST_TEMPLATE, " "), size
        )
        return when(size == acc["length_before"], acc).otherwise(next_state)

    def strip_all(text: Column) -> Column:
        passes = array_repeat(lit(0), regexp_count(text, lit(r"\{\{")))
        return aggregate(passes, make_state(text, lit(-1)), strip_innermost)["text"]

    return let(content, strip_all)
