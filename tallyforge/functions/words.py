"""Word tokenization for article text.

Text is lowercased, stripped of punctuation and split on spaces and line feeds. A token is a word
if it consists of at least five letters a-z and contains no stop word. For example, '(These' becomes
'these' and 'apple.pie' becomes 'applepie', while 'mayor' and 'naïve' are dropped.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, regexp_extract_all, regexp_replace

# Characters removed before tokenizing.
PUNCTUATION = r"[.,;:!?()\[\]{}]"

# English month and season names.
STOP_WORDS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
    "summer",
    "autumn",
    "winter",
    "spring",
)


def _normalise_text(text: Column | str) -> Column:
    return regexp_replace(lower(text), PUNCTUATION, "")


def pieces(text: Column | str) -> Column:
    """Return all non-empty tokens of the text in order, including those that are not words."""
    return regexp_extract_all(_normalise_text(text), lit(r"[^ \n]+"), 0)


@dataclass(frozen=True)
class WordRule:
    """Configurable rule for which tokens count as words.

    With ``whole_word_stop``, stop words must match the entire token, so 'mayor' is kept.
    """

    min_letters: int = 5
    stop_words: tuple[str, ...] = STOP_WORDS
    whole_word_stop: bool = False

    def holds_stop_word(self, token: Column) -> Column:
        """Return whether the token contains a stop word as a substring."""
        return reduce(or_, map(token.contains, self.stop_words), lit(False))

    def is_word(self, token: Column) -> Column:
        """Return whether the token counts as a word."""
        return token.rlike(rf"\A{self._letters()}\z") & self._is_allowed(token)

    def words(self, text: Column | str) -> Column:
        """Return the words of the text as an array, preserving order."""
        return F.filter(self._letter_pieces(text), self._is_allowed)

    def explode(self, df: DataFrame, *keep_columns: Column | str) -> DataFrame:
        """Explode ``text`` into one row per ``word`` occurrence, retaining ``keep_columns``."""
        tokens_df = df.select(
            *keep_columns, F.explode(self._letter_pieces("text")).alias("word")
        )
        return tokens_df.filter(self._is_allowed(col("word")))

    def _letters(self) -> str:
        return f"[a-z]{{{self.min_letters},}}+"

    def _letter_pieces(self, text: Column | str) -> Column:
        token_pattern = rf"(?<![^ \n]){self._letters()}(?![^ \n])"
        return regexp_extract_all(_normalise_text(text), lit(token_pattern), 0)

    def _is_allowed(self, token: Column) -> Column:
        if self.whole_word_stop:
            return ~token.isin(*self.stop_words)
        return ~self.holds_stop_word(token)


DEFAULT_WORD_RULE = WordRule()
