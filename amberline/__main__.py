import sys

from amberline.cli import main

sys.exit(main())
