"""DataFrame operators over typed telemetry."""
