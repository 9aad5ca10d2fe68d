"""Column expressions for parsing court attributes from court list entries."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, try_element_at, when

from docketlens.functions.text import tokenize

DISTRICT_OF_COLUMBIA = "District of Columbia"


def state_from_court_name(name: Column | str) -> Column:
    """Extract the state from a court name: the last word if it follows ``of``, else the last two.

    Names ending in ``Columbia`` map to the District of Columbia. Other names with fewer than two
    words return null. Three-word states are not handled here; ``patch_court_states`` resolves them.
    """
    words = tokenize(name)
    last_word = try_element_at(words, lit(-1))
    previous_word = try_element_at(words, lit(-2))
    return (
        when(last_word == "Columbia", DISTRICT_OF_COLUMBIA)
        .when(previous_word == "of", last_word)
        .otherwise(concat(previous_word, lit(" "), last_word))
    )


def circuit_code(circuit: Column | str) -> Column:
    """Trim a-z from both ends of a circuit: ``11th`` becomes ``11``, and ``D.C.`` is unchanged."""
    return btrim(circuit, lit(string.ascii_lowercase))
