"""Writers that publish output atomically, so an interrupted job can safely be rerun."""
