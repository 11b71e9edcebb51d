"""User-facing reports. Each is a lazily evaluated DataFrame over the warehouse tables."""
