"""Fixed vocabularies of the Simple English dictionary wiki.

The values must match the wiki's conventions exactly for results to be right,
so they are written out here as plain text.
"""

# Title prefixes of non-content namespaces.  The test is a case-sensitive
# prefix match on the page title; the dump's <ns> element is not consulted.
NAMESPACE_PREFIXES = (
    "Appendix:",
    "Category:",
    "Category talk:",
    "File:",
    "File talk:",
    "Help:",
    "MediaWiki:",
    "MediaWiki talk:",
    "Module:",
    "Module talk:",
    "Talk:",
    "Template:",
    "Template talk:",
    "User:",
    "User talk:",
    "Wiktionary:",
    "Wiktionary talk:",
)

# Level-2 part-of-speech headings (lower-case) and the tag each one maps to,
# in alphabetical order of the heading.
PART_OF_SPEECH_TAGS = {
    "abbreviation": "Noun",
    "acronym": "Noun",
    "adjective": "Adjective",
    "adjective 1": "Adjective",
    "adverb": "Adverb",
    "auxiliary verb": "Verb",
    "compound determinative": "Determiner",
    "conjunction": "Conjunction",
    "contraction": "Unknown",
    "demonstrative determiner": "Determiner",
    "determinative": "Determiner",
    "determiner": "Determiner",
    "expression": "Other",
    "initialism": "Noun",
    "interjection": "Particle",
    "noun": "Noun",
    "noun 1": "Noun",
    "noun 2": "Noun",
    "noun 3": "Noun",
    "prefix": "Affix",
    "preposition": "Adposition",
    "pronoun": "Pronoun",
    "proper noun": "Noun",
    "suffix": "Affix",
    "symbol": "Other",
    "verb": "Verb",
    "verb 1": "Verb",
    "verb 2": "Verb",
}

# Tag given to a heading that the table above does not list.
DEFAULT_TAG = "Unknown"

# Optional section headings (lower-case) and the entry column that collects
# their bodies, in alphabetical order of the heading.  "pronounciation" is a
# misspelling that occurs in the wiki; "abbreviation" is also a part of speech.
SECTION_ALIASES = {
    "abbreviation": "otherSpellings",
    "alternate spellings": "otherSpellings",
    "alternative forms": "otherSpellings",
    "alternative spellings": "otherSpellings",
    "antonym": "antonyms",
    "antonyms": "antonyms",
    "homonyms": "homonyms",
    "homophone": "homophones",
    "homophones": "homophones",
    "note": "notes",
    "notes": "notes",
    "notes of usage": "notes",
    "other spelling": "otherSpellings",
    "other spellings": "otherSpellings",
    "pronounciation": "pronunciation",
    "pronunciation": "pronunciation",
    "pronunciation 2": "pronunciation",
    "related": "related",
    "related old words": "related",
    "related phrases": "related",
    "related terms": "related",
    "related word": "related",
    "related word and phrases": "related",
    "related words": "related",
    "related words and expressions": "related",
    "related words and phrases": "related",
    "related words and terms": "related",
    "related words or phrases": "related",
    "related words/phrases": "related",
    "see also": "related",
    "synonym": "synonyms",
    "synonyms": "synonyms",
    "usage": "usage",
    "usage note": "usage",
    "usage notes": "usage",
    "verb usage": "usage",
}

# Column order of the nine section groups in a cleaned entry.
SECTION_GROUPS = (
    "pronunciation",
    "antonyms",
    "homonyms",
    "homophones",
    "notes",
    "otherSpellings",
    "related",
    "synonyms",
    "usage",
)

# The wiki editions whose dumps the jobs understand.
EDITIONS = (
    "simplewiktionary",
    "enwiktionary",
    "eswiktionary",
    "dawiktionary",
    "zhwiktionary",
)


def aliases_of(group):
    """Section headings folded into one group column, in vocabulary order."""
    return [alias for alias, g in SECTION_ALIASES.items() if g == group]


# Danish dictionary wiki: section-marker templates ({{-subst-|da}} and the
# like) that open a part-of-speech section, and the tag each one maps to.
DANISH_PART_OF_SPEECH_MARKERS = {
    "adj": "Adjective",
    "adv": "Adverb",
    "art": "Determiner",
    "fork": "Noun",
    "interj": "Particle",
    "konj": "Conjunction",
    "num": "Other",
    "pron": "Pronoun",
    "prop": "Noun",
    "præf": "Affix",
    "præp": "Adposition",
    "subst": "Noun",
    "suf": "Affix",
    "verb": "Verb",
}

# Danish section-marker templates that open an optional section, and the entry
# column that collects their bodies.
DANISH_SECTION_MARKERS = {
    "ant": "antonyms",
    "beslægtet": "related",
    "syn": "synonyms",
    "udtale": "pronunciation",
}
