"""Sources and sinks: landing files and the stored table layers."""
