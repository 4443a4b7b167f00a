"""Schema constraint checks over whole tables: columns, payloads, keys and the billing guard."""
