"""Patterns, word lists and constants that define the curation rules.

The rule values below must stay exactly as written for curated output to match
the established rules:

* e-mail pattern ``\\b[\\w.-]+@[\\w.-]+\\.\\w+\\b``
* phone pattern ``\\b\\d{3}[-.]?\\d{3}[-.]?\\d{4}\\b``
* English keywords: the, was, and, but, service, food, great, worst
* valid ratings 1 to 5; valid length 10 to 500 code points, inclusive
* score penalties, applied in this order: length below 20 costs 0.3, personal
  data 0.2, a missing rating 0.2, the gibberish marker ``asdf`` 0.5
* dataset version label ``2026_05_10``

Spark evaluates the patterns with ``java.util.regex``. Each pattern exists in
two dialects:

``UNICODE``
    Word characters are letters, numbers and ``_`` of any script (what Python's
    ``re`` uses for ``str``), digits are decimal digits of any script.
``ASCII``
    Word characters are ``[A-Za-z0-9_]`` and digits ``[0-9]``.

Word boundaries are spelled out with look-arounds over the dialect's word
class, because Java 17 derives ``\\b`` from Unicode letters even when ``\\w``
is ASCII.
"""

from __future__ import annotations

from dataclasses import dataclass

# Keywords of the English rules, in the order the rules list them.
ENGLISH_WORDS = ("the", "was", "and", "but", "service", "food", "great", "worst")

# Star ratings that pass the rating rule.
VALID_RATINGS = (1, 2, 3, 4, 5)

# Inclusive length bounds of the length rule, in code points.
MIN_LENGTH = 10
MAX_LENGTH = 500

# Quality-score penalties, in the order they are subtracted.
SHORT_TEXT_BELOW = 20
SHORT_TEXT_PENALTY = 0.3
PII_PENALTY = 0.2
MISSING_RATING_PENALTY = 0.2
GIBBERISH_MARKER = "asdf"
GIBBERISH_PENALTY = 0.5

# Label stamped on every curated row.
DATASET_VERSION = "2026_05_10"

# Replacement tokens for redacted personal data.
EMAIL_TOKEN = "[EMAIL]"
PHONE_TOKEN = "[PHONE]"

# Channels the feed is expected to carry.
KNOWN_SOURCES = ("mobile_app", "web", "partner_feed")

# Python's white space (str.isspace), which includes U+001C to U+001F:
# tab, LF, VT, FF, CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# Runs to be replaced by one space. A single space between printable ASCII characters needs no
# replacement, and printable characters are passed over before the many ranges of the class are tried.
WHITESPACE_RUN = f"(?![!-~])(?! [!-~]){WHITESPACE_CLASS}+"


def _boundary(word: str) -> str:
    """A word boundary taken against the given word-character class."""
    return f"(?:(?<={word})(?!{word})|(?<!{word})(?={word}))"


@dataclass(frozen=True)
class Dialect:
    """One spelling of the e-mail, phone and keyword patterns."""

    name: str
    word: str  # one word character, as a bracketed class
    word_chars: str  # the same characters, unbracketed, for use inside a class
    digit: str

    @property
    def boundary(self) -> str:
        return _boundary(self.word)

    @property
    def email(self) -> str:
        local = f"[{self.word_chars}.\\-]+"
        return f"{self.boundary}{local}@{local}\\.{self.word}+{self.boundary}"

    @property
    def phone(self) -> str:
        d = self.digit
        # The look-ahead spares the boundary test wherever no digit follows.
        return f"(?={d}){self.boundary}{d}{{3}}[-.]?{d}{{3}}[-.]?{d}{{4}}{self.boundary}"

    @property
    def english_word(self) -> str:
        words = "|".join(ENGLISH_WORDS)
        initials = "".join(sorted({w[0] for w in ENGLISH_WORDS}))
        return f"(?=[{initials}]){self.boundary}(?:{words}){self.boundary}"


UNICODE = Dialect("unicode", "[\\p{L}\\p{N}_]", "\\p{L}\\p{N}_", "\\p{Nd}")
ASCII = Dialect("ascii", "[A-Za-z0-9_]", "A-Za-z0-9_", "[0-9]")
