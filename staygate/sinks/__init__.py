"""Writers: fact and quarantine tables in a warehouse folder, and the raw-line archive."""
