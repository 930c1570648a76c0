"""Storage layer for writing, modifying and maintaining data lake tables and directories."""
