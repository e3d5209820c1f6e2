"""DuckDB SQL fragments shared by the reference queries in this package.

The reference queries implement each result independently, so they share only field names with
the Spark code and no business logic.
"""

from collections.abc import Iterable


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render the template once per name, replacing every ``@``, and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def strip_whitespace(column: str) -> str:
    whitespace = r"[\pZ\t\n\v\f\r\x{85}]+"
    return f"regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')"


def try_parse_json(text: str) -> str:
    return f"try_cast({text} AS JSON)"


def json_number(document: str, path: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast({document} ->> '$.{path}' AS DOUBLE) END"""


def json_decimal(document: str, path: str) -> str:
    text = f"({document} ->> '$.{path}')"
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast({text} AS DOUBLE) END"""


def json_type(document: str, path: str) -> str:
    return f"coalesce(json_type({document}, '$.{path}'), 'ABSENT')"


def explode_json_array(source: str, array: str) -> str:
    """Build SQL that explodes a JSON array into ``element`` and its zero-based index ``place``."""
    return f"""SELECT *, unnest(json_extract({array}, '$[*]')) AS element,
        unnest(range(json_array_length({array})::INT))::INT AS place
        FROM {source} WHERE json_type({array}) = 'ARRAY'"""


def regression_metrics(label: str, prediction: str) -> str:
    error = f"({label} - {prediction})"
    return f"""avg(abs({error})) AS mae, sqrt(avg({error} ** 2)) AS rmse,
        CASE WHEN count(*) = 1 THEN NULL
             WHEN count(DISTINCT {label}) = 1 THEN bool_and({error} = 0)::DOUBLE
             ELSE 1 - avg({error} ** 2) / var_pop({label}) END AS r2,
        100 * avg(abs({error}) / greatest(abs({label}), 1e-10)) AS mape"""


PROPERTY_TYPE = f"""CASE WHEN lower({strip_whitespace("property_type")}) IN ('house', 'casa')
    THEN 'house' ELSE 'apartment' END"""

NEIGHBORHOOD = f"""CASE {strip_whitespace("neighborhood")}
    WHEN 'Area Nobre' THEN 'Área Nobre'
    WHEN 'Area Universitaria' THEN 'Área Universitária'
    WHEN 'Regiao Residencial' THEN 'Região Residencial'
    WHEN 'Regiao Comercial' THEN 'Região Comercial'
    WHEN 'Regiao Periferica' THEN 'Região Periférica'
    ELSE coalesce({strip_whitespace("neighborhood")}, 'Região Residencial') END"""
