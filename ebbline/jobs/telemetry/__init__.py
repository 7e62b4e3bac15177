"""Jobs that process turbine telemetry: JSON frames and speed messages."""
