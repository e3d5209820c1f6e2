"""Property field defaults, normalization and derivations shared by training, scoring and events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    sha2,
    substring,
    transform,
    try_element_at,
    when,
)

from plumbline.fields import NUMERIC_FIELDS, PROFILE_STRING_FIELDS
from plumbline.functions.columns import ColumnOrName, as_column
from plumbline.functions.numbers import shortest_text
from plumbline.functions.texts import strip

# Default values for missing fields.
STRING_DEFAULTS = {
    "property_type": "apartment",
    "city": "São Paulo",
    "neighborhood": "Região Residencial",
    "state": "unknown",
    "region": "unknown",
    "price_source": "runtime_default",
}
DEFAULT_BASE_PRICE = 9769.0

# Maps unaccented neighborhood names to their canonical spellings.
NEIGHBORHOOD_SPELLINGS = {
    "Area Nobre": "Área Nobre",
    "Area Universitaria": "Área Universitária",
    "Regiao Residencial": "Região Residencial",
    "Regiao Comercial": "Região Comercial",
    "Regiao Periferica": "Região Periférica",
}

PROFILE_ID_DIGITS = 32


def canonical_property_type(text: ColumnOrName = "property_type") -> Column:
    """Map house or casa (any case) to ``house``, and null or any other value to ``apartment``."""
    is_house = as_column(text).rlike(
        r"\A\p{IsWhite_Space}*+(?i:house|casa)\p{IsWhite_Space}*+\z"
    )
    return when(is_house, "house").otherwise(STRING_DEFAULTS["property_type"])


def canonical_neighborhood(text: ColumnOrName = "neighborhood") -> Column:
    """Strip whitespace, restore accents in known names and replace null with the default."""
    name = strip(text)
    spellings = create_map(
        *(lit(spelling) for pair in NEIGHBORHOOD_SPELLINGS.items() for spelling in pair)
    )
    return coalesce(
        try_element_at(spellings, name), name, lit(STRING_DEFAULTS["neighborhood"])
    )


def canonical_categories() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that normalizes both categorical model inputs."""
    return {
        "property_type": canonical_property_type(),
        "neighborhood": canonical_neighborhood(),
    }


def property_type_label(property_type: ColumnOrName = "property_type") -> Column:
    return when(as_column(property_type) == "house", "Casa").otherwise("Apartamento")


def baseline_estimate() -> Column:
    """Compute the baseline market estimate: price per square metre times area."""
    return col("base_price_m2") * col("area_m2")


def profile_text() -> Column:
    """Concatenate the 13 profile fields with ``|``, in the format used to derive stored keys."""
    numbers = transform(array(*NUMERIC_FIELDS).cast("array<double>"), shortest_text)
    return array_join(concat(array(*PROFILE_STRING_FIELDS), numbers), "|", "None")


def profile_id(text: ColumnOrName) -> Column:
    """Hash a serialized profile into its entity key."""
    return substring(sha2(text, 256), 1, PROFILE_ID_DIGITS)
