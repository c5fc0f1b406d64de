"""What any step may need from the session: shared files, intermediate tables and small local ones."""
