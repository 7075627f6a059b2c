"""Sources: delivered patient export lines, semicolon-separated files, profiles and sweep grids."""
