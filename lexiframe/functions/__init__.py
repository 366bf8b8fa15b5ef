"""Column-level building blocks: wikitext and dictionary-line patterns."""

from lexiframe.functions.wikitext import (
    HEADING_LEVELS,
    content_title,
    extract_all,
    heading_pattern,
    headings,
    ipa,
    section_body,
    section_pattern,
    senses,
    examples,
    template_calls,
    utf8_length,
)
