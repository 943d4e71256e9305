import sys

from siteops.cli import main

sys.exit(main())
