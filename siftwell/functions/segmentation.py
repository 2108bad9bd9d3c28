"""Unicode word segmentation and the tokenizers available to an index."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwell.functions.text import words

# These constants implement the Unicode word boundary rules (UAX #29).
MAX_WORD_LENGTH = 255

# Combining marks and format characters, except the zero-width space, attach to the preceding character.
_EXTEND_CHARS = r"[\p{M}\p{Cf}&&[^\u200B]]*+"

_SINGLE_CHAR_SCRIPTS = r"\p{IsHan}\p{IsHiragana}"
_KATAKANA = r"\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70"
_UNSPACED_SCRIPTS = r"\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}"
_LETTER = (
    rf"[a-z[\p{{L}}\p{{Nl}}&&[^{_SINGLE_CHAR_SCRIPTS}{_KATAKANA}{_UNSPACED_SCRIPTS}]]]"
)

# Punctuation allowed inside a word: between two letters, and between two digits.
_MID_LETTER = r"[.:'\u00B7\u0387\u05F4\u2018\u2019\u2024\u2027\uFE13\uFE52\uFE55\uFF07\uFF0E\uFF1A]"
_MID_NUMBER = (
    r"[.,;'\u037E\u0589\u060C\u060D\u066C\u07F8\u2018\u2019\u2024\u2044\uFE10\uFE14\uFE50\uFE52\uFE54"
    r"\uFF07\uFF0C\uFF0E\uFF1B]"
)
_CONNECTORS = rf"(?:\p{{Pc}}{_EXTEND_CHARS})"

_LETTERS = (
    rf"(?:{_LETTER}++{_EXTEND_CHARS})++(?:{_MID_LETTER}{_EXTEND_CHARS}(?={_LETTER}))?+"
)
_DIGITS = (
    rf"(?:\p{{Nd}}++{_EXTEND_CHARS})++(?:{_MID_NUMBER}{_EXTEND_CHARS}(?=\p{{Nd}}))?+"
)
_ALPHANUMERIC_RUN = (
    rf"(?:(?:{_LETTERS}|{_DIGITS})++|(?:[{_KATAKANA}]{_EXTEND_CHARS})++)"
)
_WORD = rf"(?:(?<!\p{{Pc}}){_CONNECTORS}++)?+{_ALPHANUMERIC_RUN}(?:{_CONNECTORS}++{_ALPHANUMERIC_RUN}?+)*+"

# Emoji components: pictograph ranges, skin tone modifiers, regional indicators and keycaps.
_PICTOGRAPH = (
    r"[\u00A9\u00AE\u203C\u2049\u2122\u2139\u2194-\u2199\u21A9\u21AA\u231A\u231B\u2328\u23CF\u23E9-\u23F3"
    r"\u23F8-\u23FA\u24C2\u25AA\u25AB\u25B6\u25C0\u25FB-\u25FE\u2600-\u2767\u2795-\u2797\u27A1\u27B0\u27BF"
    r"\u2934\u2935\u2B05-\u2B07\u2B1B\u2B1C\u2B50\u2B55\u3030\u303D\u3297\u3299"
    r"\x{1F000}-\x{1F0FF}\x{1F170}-\x{1F19A}\x{1F201}-\x{1F6FF}\x{1F7E0}-\x{1F7FF}\x{1F90C}-\x{1FAFF}]"
)
_SKIN_TONE = r"[\x{1F3FB}-\x{1F3FF}]"
_REGIONAL_INDICATOR = r"[\x{1F1E6}-\x{1F1FF}]"
_KEYCAP = r"[#*]\uFE0F?\u20E3"
_EMOJI_ELEMENT = rf"{_PICTOGRAPH}{_EXTEND_CHARS}{_SKIN_TONE}?+{_EXTEND_CHARS}"
_EMOJI = rf"{_EMOJI_ELEMENT}(?:(?<=\u200D){_EMOJI_ELEMENT})*+|{_REGIONAL_INDICATOR}{{2}}|{_KEYCAP}"

_SEGMENT = rf"(?![\s.,])(?:{_WORD}|[{_SINGLE_CHAR_SCRIPTS}]{_EXTEND_CHARS}|(?:[{_UNSPACED_SCRIPTS}&&\p{{L}}]{_EXTEND_CHARS})++|{_EMOJI})"


def unicode_words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase words, preserving order. Returns null for null input.

    Differences from `words`: each Han ideograph and Hiragana character is a separate token, runs of Katakana
    and of unspaced Southeast Asian scripts form their own tokens, emoji are tokens,
    invisible format characters do not end a token, and tokens longer than `MAX_WORD_LENGTH` are split.
    """
    segmented_text = F.array_join(
        F.regexp_extract_all(F.lower(text), F.lit(_SEGMENT), 0), " "
    )
    return F.regexp_extract_all(
        segmented_text, F.lit(f"[^ ]{{1,{MAX_WORD_LENGTH}}}"), 0
    )


Tokenizer = Callable[[Column | str], Column]
TOKENIZERS: dict[str, Tokenizer] = {"simple": words, "unicode": unicode_words}
