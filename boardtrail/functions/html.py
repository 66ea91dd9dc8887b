"""Convert entity-escaped HTML to plain text, preserving paragraphs and bullets."""

import json
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    instr,
    left,
    lit,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from boardtrail.functions.binding import let
from boardtrail.functions.strings import (
    WHITE_SPACE,
    collapse_runs,
    replace_each,
    trim_spaces,
)

# Supported HTML entities. All others are left unchanged.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#34;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&nbsp;": " ",
    "&#160;": " ",
    "&mdash;": "—",
    "&ndash;": "–",
    "&rsquo;": "’",
    "&lsquo;": "‘",
    "&ldquo;": "“",
    "&rdquo;": "”",
    "&hellip;": "…",
    "&bull;": "•",
    "&middot;": "·",
    "&trade;": "™",
    "&reg;": "®",
    "&copy;": "©",
    "&deg;": "°",
    "&amp;": "&",
}

# Hidden elements are removed along with their content. Block elements end a paragraph.
HIDDEN_ELEMENTS = ("script", "style", "iframe", "noscript", "video", "audio")
BLOCK_ELEMENTS = "p|div|h[1-6]|tr|ul|ol|table|section|article|header|footer|blockquote"

NO_BREAK_SPACES = "\u00a0\u2007\u202f"
ZERO_WIDTH_CHARACTERS = "\u200b\u200c\u200d\ufeff"


def decode_entities(text: Column | str, layers: int = 1) -> Column:
    """Remove exactly ``layers`` layers of escaping: one layer turns ``&amp;lt;`` into ``&lt;``."""
    # Nearly all entities are escaped angle brackets, and literal replacement is fastest at that volume.
    bracket_replacements = {
        entity.replace("&", "&" + "amp;" * depth): ENTITIES[entity]
        for depth in reversed(range(layers))
        for entity in ("&lt;", "&gt;")
    }
    text = replace_each(text, bracket_replacements)
    for _ in range(layers):
        text = _decode_one_layer(text)
    return text


@cache
def html_to_text(html: str) -> Column:
    """Convert the column ``html`` to plain text. Its markup may be escaped up to two times.

    The last layer of entities is decoded after stripping tags, so an escaped ``<`` in the text is
    not mistaken for markup. Leading and trailing line breaks are preserved.
    """
    markup = decode_entities(trim_spaces(html), layers=2)
    with_breaks = regexp_replace(
        let(markup, _convert_layout_tags), _closing_tag_pattern(BLOCK_ELEMENTS), "\n\n"
    )
    return _normalize_blank_lines(_decode_one_layer(_strip_tags(with_breaks)))


def _decode_one_layer(text: Column) -> Column:
    """Decode entities in a single pass by splitting on ampersands, which avoids double decoding."""
    entity_map = from_json(lit(json.dumps(ENTITIES)), "map<string, string>")

    def decode_segment(segment: Column, index: Column) -> Column:
        end = instr(segment, ";")
        character = try_element_at(entity_map, concat(lit("&"), left(segment, end)))
        decoded = coalesce(
            concat(character, substr(segment, end + 1)), concat(lit("&"), segment)
        )
        return when(index == 0, segment).otherwise(decoded)

    return array_join(transform(split(text, "&"), decode_segment), "")


def _convert_layout_tags(markup: Column) -> Column:
    """Remove hidden elements and convert list items, line breaks, horizontal rules and table cells to text.

    One regex check lets most pages skip eleven of the twelve passes. If there are no rare tags and no ``<``
    inside another tag, only list items need converting, and their closing tags are stripped later.
    """
    rare_tags = "|".join(["!--", *HIDDEN_ELEMENTS, "br", "hr", "/td", "/th"])
    needs_all_passes = markup.rlike(f"<(?:(?iu:{rare_tags})|[^<>]*+<)")

    converted = _replace_spans(markup, "!--", "-->", " ")
    for element in HIDDEN_ELEMENTS:
        converted = _replace_spans(
            converted, _opening_tag_pattern(element), _closing_tag_pattern(element), " "
        )
    converted = regexp_replace(
        _convert_list_items(converted), _closing_tag_pattern("li"), ""
    )
    converted = regexp_replace(converted, f"<(?iu:br){WHITE_SPACE}*/?>", "\n")
    converted = _replace_spans(converted, _opening_tag_pattern("hr"), ">", "\n")
    converted = regexp_replace(converted, _closing_tag_pattern("td|th"), " ")
    return when(needs_all_passes, converted).otherwise(_convert_list_items(markup))


def _convert_list_items(markup: Column) -> Column:
    return _replace_spans(markup, _opening_tag_pattern("li"), ">", "\n- ")


def _opening_tag_pattern(name: str) -> str:
    return rf"(?iu:{name})(?!\w)"


def _closing_tag_pattern(names: str) -> str:
    return f"</(?iu:{names}){WHITE_SPACE}*>"


def _replace_spans(
    markup: Column, start_pattern: str, end_pattern: str, replacement: str
) -> Column:
    """Replace each span from ``<`` followed by ``start_pattern`` through the nearest ``end_pattern``.

    If one span is unclosed, all later ones are too. Anchoring each match to the end of the previous one stops
    the search there, so a page full of unclosed tags takes linear rather than quadratic time.
    """
    prefix_pattern = f"((?:[^<]++|<(?!{start_pattern}))*+)"
    return regexp_replace(
        markup,
        rf"(?s)\G{prefix_pattern}<{start_pattern}.*?{end_pattern}",
        f"$1{replacement}",
    )


def _strip_tags(markup: Column) -> Column:
    """Remove text from each ``<`` through the next ``>``. An unclosed trailing tag is matched once and preserved."""
    return regexp_replace(markup, "<(?:[^>]*+>|(?<=(<))([^>]*+))", "$1$2")


def _normalize_blank_lines(text: Column) -> Column:
    text = regexp_replace(text, f"[{ZERO_WIDTH_CHARACTERS}]", "")
    text = collapse_runs(text, rf"[ \t\r\f\x0B{NO_BREAK_SPACES}]")
    text = replace_each(text, {" \n": "\n", "\n ": "\n"})
    return let(regexp_replace(text, "\n\n\n+", "\n\n"), trim_spaces)
