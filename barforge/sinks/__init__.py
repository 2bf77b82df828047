"""Writers for bar tables and files, each checked by reading it back."""
