"""Sources and sinks: recorded tables, the web API, the topic, the landing area,
staging loads and the CSV export."""
