"""Sources and sinks: raw input readers, published table writers and loaders."""

from supplyscope.sources.inputs import (
    INPUT_COLUMNS,
    INPUT_TABLES,
    ORDER_COLUMN,
    MissingColumnsError,
    first_available_input,
    input_path,
    read_input,
    read_inputs,
    read_text_csv,
    require_columns,
)

__all__ = [
    "INPUT_COLUMNS",
    "INPUT_TABLES",
    "MissingColumnsError",
    "ORDER_COLUMN",
    "first_available_input",
    "input_path",
    "read_input",
    "read_inputs",
    "read_text_csv",
    "require_columns",
]
