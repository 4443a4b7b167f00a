"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import string
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.words import hash_spans, mix64, lengths_to_offsets

# Characters stripped from both ends of a word.
_PUNCTUATION = string.punctuation + "«»‹›“”„‘’‚…–—¿¡€£¥°"


class SlotType(IntEnum):
    """The placeholder type of a word, stored in the lowest bits of its hashed value."""

    NONE = 0
    NUMBER = 1
    UNIT = 2
    PRONOUN = 3
    NAME = 4


SLOT_BITS = 0b111


@dataclass(frozen=True)
class SlotLexicon:
    """Space-separated lists of lowercase words used to detect slots. The defaults are English.

    A number is in `numbers` or starts with a digit. A unit is in `units`, with an optional plural "s".
    A name is a capitalised word not in `openers`, the common words capitalised only to start a sentence.
    Pronouns are slots because they change along with names.
    """

    numbers: str = (
        "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
        "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand "
        "million billion dozen half twice thrice"
    )
    units: str = (
        "mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches "
        "foot feet ft yard mile acre hectare "
        "mg g kg milligram gram kilogram ounce oz pound lb ton tonne "
        "ml l milliliter millilitre liter litre cup pint quart gallon "
        "second minute hour day week month year mph kph km/h m/s "
        "cent dollar euro yen rupee percent degree celsius fahrenheit watt volt joule calorie"
    )
    pronouns: str = (
        "he she they him her them his hers their theirs himself herself themselves"
    )
    openers: str = (
        "a after all an and are as at before but by each every find for from how if in is it of on so that "
        "the then there these this to was we what when where which while who why with you"
    )

    def classify(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalised words (lowercased, with units made singular) and the `SlotType` of each."""
        lowercased = pc.utf8_lower(words)
        first_chars = pc.utf8_slice_codeunits(words, 0, 1)

        def is_in(vocabulary: list[str]) -> pa.Array:
            return pc.is_in(lowercased, pa.array(vocabulary, lowercased.type))

        is_unit = is_in(
            [unit + suffix for unit in self.units.split() for suffix in ("", "s")]
        )
        masks = {
            SlotType.NUMBER: pc.or_(
                pc.utf8_is_numeric(first_chars), is_in(self.numbers.split())
            ),
            SlotType.UNIT: is_unit,
            SlotType.PRONOUN: is_in(self.pronouns.split()),
            SlotType.NAME: pc.and_not(
                pc.utf8_is_upper(first_chars), is_in(self.openers.split())
            ),
        }
        slots = np.select(
            [mask.to_numpy(zero_copy_only=False) for mask in masks.values()],
            list(masks),
        )
        return pc.if_else(
            is_unit, pc.ascii_rtrim(lowercased, "s"), lowercased
        ), slots.astype(np.uint64)


@dataclass(frozen=True)
class CanonicalTokens:
    """Flattened word hashes for a batch of texts. Text i spans `offsets[i]` to `offsets[i + 1]`.

    `template` uses one placeholder per slot type. `values` holds the hash of the word itself, ignoring
    case and surrounding punctuation, with its `SlotType` stored in the `SLOT_BITS`.
    """

    offsets: np.ndarray
    template: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(texts: pa.Array, lexicon: SlotLexicon) -> CanonicalTokens:
        tokens = pc.utf8_split_whitespace(texts.cast(pa.large_string()))
        encoded = tokens.flatten().dictionary_encode()
        words, slots = lexicon.classify(pc.utf8_trim(encoded.dictionary, _PUNCTUATION))
        lengths = pc.binary_length(words).to_numpy()
        hashes = hash_spans(
            bytes(words.buffers()[2] or b""), lengths_to_offsets(lengths)[:-1], lengths
        )
        codes = encoded.indices.to_numpy()
        is_word = (lengths > 0)[codes]
        codes = codes[is_word]
        template = np.where(slots, mix64(slots), hashes)
        values = hashes & ~np.uint64(SLOT_BITS) | slots
        return CanonicalTokens(
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
            template[codes],
            values[codes],
        )

    @property
    def literal(self) -> np.ndarray:
        """Word hashes with the slot type masked out, so that matching is case-insensitive."""
        return self.values | np.uint64(SLOT_BITS)
