"""DataFrame transformations for the conversion and refresh jobs."""
