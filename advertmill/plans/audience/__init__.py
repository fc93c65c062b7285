"""Reports on advert audiences and traffic sources."""
