"""Parsing of text that comes from outside: JSON bodies, spelled numbers and persona texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    replace,
    schema_of_variant,
    size,
    split,
    substring_index,
    transform,
    translate,
    try_variant_get,
    when,
    xxhash64,
)

_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_DECIMAL_NUMBER = r"\A\s*+[+-]?+(\d++(\.\d*+)?+|\.\d++)([eE][+-]?+\d++)?+\s*+\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CODE_FENCE = "```"


def strip(text: Column) -> Column:
    """Remove outer white space of every kind, where ``trim`` removes only blanks."""
    return btrim(text, lit(_WHITE_SPACE))


def parse_strict_json_object(text: Column, fields: str) -> Column:
    """A struct of the declared top-level ``fields``; null unless ``text`` is exactly one strict JSON object.

    ``from_json`` stops after the first value and ignores whatever trails it. So the text is parsed as the first
    element of a list that ends with the text's own hash: only if the hash comes out second was nothing left over.
    """
    seal = xxhash64(text).cast("string")
    sealed = concat(lit("["), text, lit(',{"_seal":"'), seal, lit('"}]'))
    parsed = from_json(sealed, f"array<struct<{fields}, _seal string>>", _STRICT_JSON)

    def unseal(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1)["_seal"] == seal), get(items, 0)
        )

    # Passing the list through a lambda parses it once, however often ``unseal`` looks at it.
    return transform(array(parsed), unseal)[0]


def extract_json_string(value: Column) -> Column:
    """The text of a variant that is a JSON string; null for numbers and every other kind."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_finite_number(text: Column) -> Column:
    """The finite number that ``text`` spells in decimal or exponent notation, else null."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def reply_text(reply_body: Column) -> Column:
    """The first answer in a language model's JSON reply, unfenced; null if the reply holds no such text."""
    candidates = parse_strict_json_object(reply_body, "candidates variant")[
        "candidates"
    ]
    answer = strip(
        extract_json_string(
            try_variant_get(candidates, "$[0].content.parts[0].text", "variant")
        )
    )
    return when(
        answer.startswith(_CODE_FENCE), replace(answer, lit(_CODE_FENCE))
    ).otherwise(answer)


def persona_name(persona: Column, cluster_id: Column) -> Column:
    """The name in ``[Name]: text``. A text without a colon is named after its cluster."""
    name = strip(translate(substring_index(persona, ":", 1), "[]", ""))
    return when(persona.contains(":"), name).otherwise(
        concat(lit("Cluster "), cluster_id.cast("string"))
    )


def persona_description(persona: Column) -> Column:
    """The text in ``[Name]: text``. A text without a colon is kept as it is."""
    return coalesce(strip(get(split(persona, ":", 2), 1)), persona)
