"""Generic DataFrame operators with no subscriber- or wave-specific logic."""
