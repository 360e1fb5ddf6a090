"""Column expressions: delay text, model codes, distance and the CSV line format."""

from roadlens.functions.codes import label_name, severity_code, traffic_label, weather_type_code
from roadlens.functions.csvline import (
    encode_line,
    event_columns,
    format_time,
    parse_decimal,
    parse_time,
    split_fields,
    unquote,
)
from roadlens.functions.delay import delay_minutes, number_value
from roadlens.functions.geo import haversine_m

__all__ = [
    "delay_minutes", "encode_line", "event_columns", "format_time", "haversine_m",
    "label_name", "number_value", "parse_decimal", "parse_time", "severity_code",
    "split_fields", "traffic_label", "unquote", "weather_type_code",
]
