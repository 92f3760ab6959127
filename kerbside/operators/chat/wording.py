"""Localized sentence templates for answers."""

from kerbside.functions.literals import literal, literals

LANGUAGES = ("es", "en", "ko")

# One Java format string per language, in the order of LANGUAGES.
SENTENCE_TEMPLATES = {
    "stop": ("Parada %s (%s):", "Stop %s (%s):", "%s 정류장 (%s):"),
    "line": ("Línea %s", "Line %s", "%s번"),
    "now": ("llegando ahora", "arriving now", "곧 도착"),
    "under_a_minute": ("menos de 1 min", "under 1 min", "1분 이내"),
    "minutes": ("%s min", "%s min", "%s분 후"),
    "second_bus": ("(siguiente: %s)", "(next: %s)", "(다음 버스: %s)"),
    "no_bus": (
        "pasa por aquí, pero ahora no viene ningún bus",
        "calls here, but no bus is due now",
        "이 정류장에 서지만 지금은 오는 버스가 없어요",
    ),
    "terminus": (
        "[cabecera: puede faltar la estimación]",
        "[first stop: there may be no estimate]",
        "[기점이라 예상 시간이 없을 수 있어요]",
    ),
    "stale": (
        "[dato quizá desactualizado]",
        "[may be out of date]",
        "[오래된 정보일 수 있어요]",
    ),
    "flagged": ("[con aviso]", "[alert in force]", "[운행 알림 있음]"),
    "lines": (
        "En la parada %s (%s) paran estas líneas: %s.",
        "These lines call at stop %s (%s): %s.",
        "%s 정류장 (%s) 정차 노선: %s.",
    ),
    "alert": (
        "La línea %s tiene un aviso activo: %s",
        "Line %s has an active alert: %s",
        "%s번에 운행 알림이 있어요: %s",
    ),
    "cause": ("(causa: %s)", "(cause: %s)", "(원인: %s)"),
    "effect": ("(efecto: %s)", "(effect: %s)", "(영향: %s)"),
    "no_alert": (
        "La línea %s no tiene avisos activos.",
        "Line %s has no active alerts.",
        "%s번에는 운행 알림이 없어요.",
    ),
    "weekday": ("entre semana", "on weekdays", "평일"),
    "weekend": ("en fin de semana", "at weekends", "주말"),
    "frequency": (
        "La línea %s pasa cada %s min %s.",
        "Line %s runs every %s min %s.",
        "%1$s번은 %3$s에 %2$s분 간격으로 다녀요.",
    ),
    "not_enough_data": (
        "Aún faltan observaciones para dar la frecuencia de la línea %s.",
        "There are too few observations yet to give the frequency of line %s.",
        "%s번의 배차 간격을 알려 드리기에는 아직 관측이 부족해요.",
    ),
    "not_served": (
        "La línea %s no para en %s.",
        "Line %s does not call at %s.",
        "%s번은 %s에 서지 않아요.",
    ),
    "unknown_line": (
        "No tengo datos de la línea %s en esta zona.",
        "I have no data on line %s in this area.",
        "이 구역에는 %s번 정보가 없어요.",
    ),
    "unknown_stop": (
        "No tengo datos de esa parada; solo cubro el centro.",
        "I have no data on that stop; I only cover the city centre.",
        "그 정류장 정보는 없어요. 도심 구역만 안내해요.",
    ),
    "which_stop": (
        "¿En qué parada estás? Dime su número o su nombre.",
        "Which stop are you at? Tell me its number or name.",
        "어느 정류장인가요? 번호나 이름을 알려 주세요.",
    ),
    "which_of_stops": (
        "Hay %s paradas llamadas %s. ¿Cuál es el número de la tuya?",
        "There are %s stops called %s. What is the number of yours?",
        "%2$s 정류장이 %1$s곳 있어요. 정류장 번호를 알려 주세요.",
    ),
    "which_line": (
        "¿A qué línea te refieres?",
        "Which line do you mean?",
        "어느 노선을 말씀하시나요?",
    ),
    "unsupported": (
        "No tengo datos de tarifas, billetes, ocupación ni causas de retrasos.",
        "I have no data on fares, tickets, crowding or the causes of delays.",
        "요금, 승차권, 혼잡도, 지연 원인에 대한 정보는 없어요.",
    ),
    "off_topic": (
        "Solo puedo ayudarte con las líneas y paradas de autobús del centro.",
        "I can only help with the bus lines and stops of the city centre.",
        "도심 버스 노선과 정류장에 대해서만 도와드릴 수 있어요.",
    ),
}

# Rider-facing translations of GTFS-Realtime alert causes and effects, in the order of LANGUAGES.
ALERT_TERMS = {
    "ACCIDENT": ("accidente", "accident", "사고"),
    "CONSTRUCTION": ("obras", "roadworks", "공사"),
    "DEMONSTRATION": ("manifestación", "demonstration", "집회"),
    "HOLIDAY": ("festivo", "holiday", "공휴일"),
    "MAINTENANCE": ("mantenimiento", "maintenance", "정비"),
    "STRIKE": ("huelga", "strike", "파업"),
    "TECHNICAL_PROBLEM": ("avería", "technical problem", "고장"),
    "WEATHER": ("mal tiempo", "weather", "기상 악화"),
    "ADDITIONAL_SERVICE": ("refuerzo", "extra buses", "증편"),
    "DETOUR": ("desvío", "diversion", "우회"),
    "MODIFIED_SERVICE": ("servicio modificado", "changed service", "운행 변경"),
    "NO_SERVICE": ("sin servicio", "no service", "운행 중단"),
    "REDUCED_SERVICE": ("servicio reducido", "fewer buses", "감축 운행"),
    "SIGNIFICANT_DELAYS": ("retrasos", "delays", "지연"),
    "STOP_MOVED": ("parada trasladada", "stop moved", "정류장 이전"),
}


def render_sentence(template_name: str, *values: str) -> str:
    """Build an expression filling the template for the row's ``lang`` with the given expressions."""
    template = _select_translation(
        f"array({literals(SENTENCE_TEMPLATES[template_name])})"
    )
    return f"format_string({', '.join([template, *values])})" if values else template


def translate_alert_term(code: str) -> str:
    """Build an expression translating an alert cause or effect into the row's ``lang``.

    Unknown codes fall back to lower case with underscores replaced by spaces.
    """
    map_entries = ", ".join(
        f"{literal(name)}, array({literals(v)})" for name, v in ALERT_TERMS.items()
    )
    translation = _select_translation(f"try_element_at(map({map_entries}), {code})")
    return f"coalesce({translation}, lower(replace({code}, '_', ' ')))"


def _select_translation(translations: str) -> str:
    return f"get({translations}, int(array_position(array({literals(LANGUAGES)}), lang)) - 1)"
