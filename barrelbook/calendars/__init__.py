"""Exchange calendars: bid windows, notice dates, holidays and settlement date coverage."""
