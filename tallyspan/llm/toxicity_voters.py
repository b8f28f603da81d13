"""Cheap, noisy labeling functions (voters) for toxicity, based on cue lexicons and regexes.

A *cue* is either a lowercase word or a stem, written as a word prefix followed by `*`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyspan.llm.words import Words

STEM_LENGTHS = range(3, 8)
MAX_WORDS_PER_RECURRING_CUE = 300

# Common abusive terms, by category.
LEXICONS = {
    "slights": "idiot idiots idiotic moron morons imbecile stupid dumb dimwit cretin".split(),
    "name_calling": "loser losers jerk clown fool creep freak coward scumbag lowlife".split(),
    "contempt": "pathetic worthless disgusting despicable vile repulsive revolting".split(),
    "dehumanising": "scum trash vermin filth subhuman degenerates".split(),
    "profanity": "fuck* shit* bitch* bullshit asshole assholes bastard dickhead wanker".split(),
    "german": "dummkopf vollidiot trottel arschloch abschaum versager widerlich".split(),
    "french": "imbécile crétin abruti connard connasse salaud ordure minable".split(),
    "spanish": "idiota imbécil estúpido estúpida gilipollas cabrón escoria asqueroso".split(),
}
# RE2 patterns, matched against the raw text.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a piece of|a waste of)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:will|'ll|gonna|going to) (?:kill|hurt|destroy) you|kill yourself)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*#1!]t|b[*#1!]tch|[i1]d1[o0]t|[i1]di0t|stup[1!]d)",
}


def find_cues(
    words: Words, cues: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and cue indices of distinct matches, and each text's matching word count."""
    vocab = words.vocabulary
    cue_array = pa.array(cues, pa.string())
    stem_lengths = {len(cue) - 1 for cue in cues if cue.endswith("*")}
    prefixes = (pc.utf8_slice_codeunits(vocab, 0, length) for length in stem_lengths)
    forms = [
        vocab,
        *(pc.binary_join_element_wise(prefix, "*", "") for prefix in prefixes),
    ]
    lookup = np.array(
        [pc.index_in(form, cue_array).fill_null(-1).to_numpy() for form in forms]
    )
    hits = np.flatnonzero((lookup >= 0).any(axis=0)[words.codes])
    row_ids = np.searchsorted(words.offsets, hits, "right") - 1
    cue_ids = lookup[:, words.codes[hits]]
    pairs = np.divmod(np.unique((row_ids << 32 | cue_ids)[cue_ids >= 0]), 1 << 32)
    return *pairs, np.bincount(row_ids, minlength=len(words.offsets) - 1)


@dataclass(frozen=True)
class Voters:
    """Labeling functions: each lexicon or pattern casts a toxic vote on the texts it matches.

    An additional voter, `recurring`, fires when matches across all lexicons occur at least twice
    and average at least one per `MAX_WORDS_PER_RECURRING_CUE` words.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        """Voter names, in the column order of the vote matrix."""
        return [*self.lexicons, *self.patterns, "recurring"]

    @property
    def cues(self) -> list[str]:
        """Sorted distinct cues from all lexicons."""
        return sorted({cue for lexicon in self.lexicons.values() for cue in lexicon})

    def votes(self, texts: pa.StringArray, words: Words) -> np.ndarray:
        """Return a boolean text-by-voter matrix. `words` must hold the terms of `texts`."""
        cues = self.cues
        votes = np.zeros((len(texts), len(self.names)), bool)
        row_ids, cue_ids, n_matches = find_cues(words, cues)
        for voter_id, lexicon in enumerate(self.lexicons.values()):
            votes[row_ids[np.isin(cues, lexicon)[cue_ids]], voter_id] = True
        for voter_id, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            votes[:, voter_id] = np.asarray(pc.match_substring_regex(texts, pattern))
        min_matches = np.diff(words.offsets) / MAX_WORDS_PER_RECURRING_CUE
        votes[:, -1] = n_matches >= np.maximum(min_matches, 2)
        return votes
