"""Patterns for refusals, incidents, stops, lines and wait times in Spanish assistant messages."""

from kerbside.functions.literals import literal
from kerbside.functions.text import extract_first_group, matches

# Phrases indicating that the assistant could not answer.
REFUSALS = (
    "no tengo suficiente información",
    "no se espera la llegada de un bus",
    "no hay ningún autobús próximo",
    "especificar el nombre de la parada",
    "no puedo obtener",
    "no he podido obtener",
    "no he podido acceder",
    "problema técnico",
    "error técnico",
    "intenta de nuevo más tarde",
    "intenta consultarlo de nuevo",
    "no puedo acceder a los datos",
    "no puedo acceder a la información",
)

# Keywords for detecting bus-related messages, incidents and negations.
BUS_WORDS = r"(?iu)bus|autobús|línea|parada|estación|llegad|tard|minuto"
INCIDENT_WORDS = r"(?iu)incidencia|desv[ií]os|corte|aver[ií]a"
NEGATIONS = r"(?<![A-Za-z0-9_])(?iu:no|sin|ningun|ninguna|ninguno)(?![A-Za-z0-9_])"

# Patterns for stop numbers and line labels.
STOP_NUMBER = r"(?iu)parada\s+(\d{3,})"
LINE_LABEL = r"(?iu)líneas?\s*([A-Z]?\d+[A-Z]?)"

# Patterns for the metadata fields sent with an answer.
LINE_NUMBER = r"(?iu)l[ií]neas?\s*(\d+)"
NAME_AFTER_NUMBER = r"parada\s+\d+\s*\(?([A-Za-zÁÉÍÓÚÑáéíóúñ\s]+)"
WAIT_MINUTES = r"(?iu)(?:en|tarda)\s*(\d+)\s*min"

# Patterns for bus card fields.
FIRST_BUS = r"(?iu)(?:en|tarda|:)\s*(\d+)\s*min"
SECOND_BUS = r"(?iu)(?:siguiente|segundo)(?: bus| autobús)?[\s:]*(?:pasará |llegará |en )?(\d+)\s*min"
DESTINATION = r"(?iu)(?:con\s+destino|hacia|→)\s+([A-ZÁÉÍÓÚÑ][A-ZÁÉÍÓÚÑ\s-]+)"
STOP_NAME = (
    r"(?iu)(?:parada|estación)\s+(?:de\s+)?([A-ZÁÉÍÓÚÑ]+(?:\s*[-–—]\s*[A-ZÁÉÍÓÚÑ]+)*+)"
)


def is_refusal(text: str) -> str:
    """Check whether the text contains a refusal phrase."""
    return f"coalesce({matches(f'lower({text})', '|'.join(REFUSALS))}, false)"


def is_bus_related(text: str) -> str:
    """Check whether the text contains a bus-related keyword."""
    return f"coalesce({matches(text, BUS_WORDS)}, false)"


def reports_incident(text: str) -> str:
    """Check for an incident keyword, with no negation before the first match in its clause."""
    prefix = f"get(split({text}, {literal(INCIDENT_WORDS)}, 2), 0)"
    clause = f"substring_index(translate({prefix}, ',;', '..'), '.', -1)"
    return f"coalesce({matches(text, INCIDENT_WORDS)} AND NOT {matches(clause, NEGATIONS)}, false)"


def extract_stop_number(text: str) -> str:
    """Extract the first stop number in the text as a string of digits."""
    return extract_first_group(text, STOP_NUMBER)


def extract_line_label(text: str) -> str:
    """Extract the first line label in the text, preserving its case."""
    return extract_first_group(text, LINE_LABEL)
