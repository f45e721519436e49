"""Instance pool migration. These jobs write configurations and plans but send no API requests."""
