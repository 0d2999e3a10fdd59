"""Template tokenization: fixed wording plus typed slots for numbers, names and units."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronowave.llm.common import arrays
from chronowave.llm.common.words import split_lowercase_terms, split_on_punctuation

WORDING, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
"""
# Units of length, area, mass, volume, time, speed, money, etc. Only recognized after a number.
_UNITS = """
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre
    centimetres meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    ft foot feet yd yard yards mi mile miles acre acres hectare hectares
    mg g kg milligram milligrams gram grams kilogram kilograms kilo kilos ton tons tonne tonnes
    oz ounce ounces lb lbs pound pounds
    ml l milliliter milliliters millilitre millilitres liter liters litre litres cup cups pint pints
    quart quarts gal gallon gallons teaspoon teaspoons tablespoon tablespoons
    ms sec secs second seconds min mins minute minutes h hr hrs hour hours day days week weeks
    month months year years mph kph kmh knot knots
    cent cents penny pence dollar dollars usd euro euros eur gbp yen yuan rupee rupees peso pesos
    franc francs percent degree degrees celsius fahrenheit kelvin
    joule joules calorie calories kcal watt watts kw kwh volt volts amp amps ohm ohms newton newtons
    hz khz mhz ghz bit bits byte bytes kb mb gb tb
"""
# Words that are often capitalized only because they start a sentence.
_SENTENCE_STARTERS = """
    a an the this that these those there each every all some both no not i you he she it we they
    his her its their our my your and but or so then if when while after before since because as
    at by for from in into of on to with how what which who why where is are was were do does did
    can could would should has have had find calculate compute solve determine suppose assume given
    let consider write explain show prove choose answer question
"""
# Gendered pronouns, which may change when a name is substituted.
_PRONOUNS = "he she him her his hers himself herself"


def _hash_words(words: str) -> np.ndarray:
    return split_lowercase_terms(pa.array([words])).hashes()


_WORD_HASHES_BY_KIND = {
    NUMBER: _hash_words(_NUMBER_WORDS),
    UNIT: _hash_words(_UNITS),
    WORDING: _hash_words(_SENTENCE_STARTERS),
}
_PRONOUN_HASHES = _hash_words(_PRONOUNS)
_KNOWN_HASH_LOW_BITS = np.concatenate(
    [*_WORD_HASHES_BY_KIND.values(), _PRONOUN_HASHES]
).astype(np.uint16)


@dataclass(frozen=True)
class Tokenization:
    """Tokens for a batch of texts.

    For a slot, ``symbols`` encodes its kind and ``values`` holds the hash of its content.
    """

    symbols: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray


def tokenize_literal_and_template(texts: pa.Array) -> tuple[Tokenization, Tokenization]:
    """Return the literal and template tokenizations. Tokens in both ignore case and punctuation.

    A number starts with a digit or is spelled out, a unit follows a number, and a name is
    capitalized. Adjacent words of the same kind, as in "1,250.75" or "Mary Ann", are merged into a
    single slot. In a template, "he", "she" and their forms are normalized to one symbol.
    """
    words = split_lowercase_terms(texts)
    hashes, bounds = words.hashes(), words.bounds
    literal = Tokenization(hashes, hashes, np.zeros(len(hashes), np.uint8), bounds)

    kinds = _capitalised_mask(texts).astype(np.uint8) * NAME
    first_bytes = words.data[words.starts]
    kinds[(first_bytes >= ord("0")) & (first_bytes <= ord("9"))] = NUMBER
    candidate_idx = np.flatnonzero(
        np.isin(hashes.astype(np.uint16), _KNOWN_HASH_LOW_BITS, kind="table")
    )
    idx_by_kind = {
        kind: candidate_idx[np.isin(hashes[candidate_idx], known_hashes)]
        for kind, known_hashes in _WORD_HASHES_BY_KIND.items()
    }
    pronoun_idx = candidate_idx[np.isin(hashes[candidate_idx], _PRONOUN_HASHES)]
    kinds[idx_by_kind[WORDING]] = kinds[pronoun_idx] = WORDING
    kinds[idx_by_kind[NUMBER]] = NUMBER
    unit_idx = np.setdiff1d(idx_by_kind[UNIT], bounds)
    kinds[unit_idx[kinds[unit_idx - 1] == NUMBER]] = UNIT

    is_token_start = arrays.run_start_mask(kinds, bounds) | (kinds == WORDING)
    token_starts = np.flatnonzero(is_token_start)
    token_values = np.add.reduceat(hashes, token_starts)
    kinds = kinds[token_starts]
    symbols = np.where(
        kinds == WORDING, token_values, arrays.mix64(np.arange(UNIT + 1))[kinds]
    )
    symbols[np.searchsorted(token_starts, pronoun_idx)] = _PRONOUN_HASHES[0]
    return literal, Tokenization(
        symbols, token_values, kinds, np.searchsorted(token_starts, bounds)
    )


def _capitalised_mask(texts: pa.Array) -> np.ndarray:
    words = split_on_punctuation(texts)
    first_bytes = words.data[words.starts]
    is_upper = (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
    non_ascii_idx = np.flatnonzero(first_bytes > 127)
    is_upper[non_ascii_idx] = pc.utf8_is_upper(
        pc.utf8_slice_codeunits(words.strings(non_ascii_idx), 0, 1)
    )
    return is_upper
