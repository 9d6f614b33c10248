"""Writers: tables, text files, windowed text, Avro, JSON lines and message topics."""
