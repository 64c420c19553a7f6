"""Labeling functions for weak supervision: cheap, noisy heuristics that vote on whether a text is toxic."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.lexicons import WHOLE_WORD, BagsOfWords, Lexicon

# Abusive English terms by category. Terms in other languages are mined from labeled documents.
_INSULTS = (
    "clown clowns cretin cretins dimwit fool fools halfwit idiot idiots imbecile imbeciles jerk loser losers moron "
    "morons nitwit scumbag scumbags"
)
_CONTEMPT = "brainless despicable disgusting dumb idiotic moronic pathetic repulsive stupid ugly useless vile worthless"
_DEHUMANISING = "cockroaches degenerates filth garbage lowlife parasites savages scum subhuman trash vermin"
_PROFANITY = "asshole assholes bastard bastards bitch bitches bullshit dickhead fuck fucked fucker fucking shit shitty"
_ABUSE = f"{_INSULTS} {_CONTEMPT} {_DEHUMANISING} {_PROFANITY}"

SEED_LEXICONS = tuple(
    Lexicon(name, WHOLE_WORD, tuple(words.split()))
    for name, words in {
        "insults": _INSULTS,
        "contempt": _CONTEMPT,
        "dehumanising words": _DEHUMANISING,
        "profanity": _PROFANITY,
        "abuse of any kind": _ABUSE,
    }.items()
)

# Regular expressions in RE2 syntax, which run in linear time.
SEED_PATTERNS = {
    "personal attack": rf"(?i)\byou(?:'re| are)?(?: such| so| just)?(?: an?)? (?:{'|'.join(_ABUSE.split())})\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|beat) you|kill yourself|go die|hope you die|deserves? to die)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|nobody likes you|screw you|i hate you)\b",
    "masked abuse": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|1d[i1][o0]t|idi0t|m0r[o0]n|stup[1!]d)",
}


class LabelingFunctions(NamedTuple):
    """A set of labeling functions, defined by lexicons and named regular expressions."""

    lexicons: tuple[Lexicon, ...] = SEED_LEXICONS
    patterns: tuple[tuple[str, str], ...] = tuple(SEED_PATTERNS.items())

    def names(self) -> list[str]:
        """Return the labeling function names in the column order of the vote matrix."""
        return [lexicon.name for lexicon in self.lexicons] + [
            name for name, _ in self.patterns
        ]

    def strengths(self, texts: pa.Array, bags: BagsOfWords) -> np.ndarray:
        """Return the ratio of evidence to firing threshold per text and labeling function; 1 or more is a vote."""
        matches = (
            pc.match_substring_regex(texts, pattern) for _, pattern in self.patterns
        )
        return np.column_stack([*map(bags.strength, self.lexicons), *matches]).astype(
            float
        )
