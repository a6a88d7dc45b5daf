"""Text preparation as Column expressions: lowercasing, link removal, tokens, stop words.

All of it is built from Spark SQL built-ins, so it runs in the JVM and needs no UDF.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in the library's own order.
ENGLISH_STOP_WORDS = tuple(
    """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
she her hers herself it its itself they them their theirs themselves what which who whom this
that these those am is are was were be been being have has had having do does did doing a an
the and but if or because as until while of at by for with about against between into through
during before after above below to from up down in out on off over under again further then
once here there when where why how all any both each few more most other some such no nor not
only own same so than too very s t can will just don should now i'll you'll he'll she'll we'll
they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't
wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
there's what's when's where's who's why's would
""".split()
)

# The forum words removed on top of the English list.
FORUM_STOP_WORDS = tuple(
    "https co get like just people know time think see good make want need way even really".split()
)

# The full list the gold layer removes: 197 distinct words.
STOP_WORDS = tuple(dict.fromkeys(ENGLISH_STOP_WORDS + FORUM_STOP_WORDS))

# Token patterns (Java regex).  ASCII word runs are what the layers use; the Unicode pattern
# keeps accented, Arabic, Cyrillic and CJK words whole.
ASCII_WORD = r"[A-Za-z0-9_]+"
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"

# A link: 'http' and the non-white-space run after it (case-sensitive).
LINK = r"http\S+"


def lowercase(text: Column) -> Column:
    """Unicode lowercase; white space, punctuation and links stay."""
    return F.lower(text)


def strip_links(text: Column) -> Column:
    """Delete every maximal 'http' + non-white-space run; the spaces around it stay."""
    return F.regexp_replace(text, F.lit(LINK), F.lit(""))


def word_tokens(text: Column, pattern: str = ASCII_WORD) -> Column:
    """Maximal runs matching ``pattern`` in order, repeats kept; '' gives [], null gives null."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def drop_stop_words(tokens: Column, words: Iterable[str] = STOP_WORDS) -> Column:
    """Remove listed words, keeping order and repeats (not a set difference)."""
    words = list(words)
    return F.filter(tokens, lambda t: ~t.isin(words))


def content_tokens(text: Column, pattern: str = ASCII_WORD, words: Iterable[str] = STOP_WORDS) -> Column:
    """Tokens of a post body: lowercase, split into word runs, drop stop words."""
    return drop_stop_words(word_tokens(lowercase(text), pattern), words)


def comment_tokens(body: Column, pattern: str = ASCII_WORD, words: Iterable[str] = STOP_WORDS) -> Column:
    """Tokens of a comment body: lowercase first, then delete links, split, drop stop words."""
    return drop_stop_words(word_tokens(strip_links(lowercase(body)), pattern), words)


# A link as the host report sees it: a run of non-white-space starting with http:// or
# https:// at the start of the text, after white space, or after a bracket or parenthesis.
LINK_WITH_SCHEME = r"(^|[\s(\[])(https?://\S*)"


def link_hosts(lower_body: Column) -> Column:
    """Hosts of the links in a lowercased body, in order; empty hosts are skipped.

    A link may follow a bracket or parenthesis; the host ends at '/', '?', '#', ')' or ']'.
    """
    links = F.regexp_extract_all(lower_body, F.lit(LINK_WITH_SCHEME), 2)
    hosts = F.transform(links, lambda s: F.regexp_extract(s, r"^https?://([^/?#)\]]*)", 1))
    return F.filter(hosts, lambda h: h != "")


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """True when ``text`` starts with one of ``prefixes`` (exact, case-sensitive).

    Prefixes are grouped by length, so the test is one substring hash lookup per distinct
    length instead of one comparison per prefix.  Null text gives null.
    """
    by_length: dict[int, list[str]] = {}
    for p in prefixes:
        by_length.setdefault(len(p), []).append(p)
    tests = [F.substring(text, 1, n).isin(sorted(group)) for n, group in sorted(by_length.items())]
    return reduce(lambda a, b: a | b, tests) if tests else F.when(text.isNotNull(), F.lit(False))
