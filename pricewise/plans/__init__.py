"""Jobs over an input folder, versioned output tables and the full pricing refresh."""
