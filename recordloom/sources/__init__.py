"""Sources: landing tables of the legacy systems, their parsers, and sinks."""
